"""Information-theoretic PII redaction, based on Sánchez and Batet, "C-sanitized" (2016).

The protected entities are the identifiers in the corpus. Masking them is not enough if a term often
co-occurs with one and rarely appears elsewhere, such as a rare surname next to its owner's phone
number. With probabilities estimated over all documents, a term's *disclosure* is the largest
fraction of an entity's information content that it reveals::

    PMI(entity; term) / IC(entity) = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

A term that discloses too much is generalised to its prefix wherever it occurs, if the prefix is
below the threshold, and is removed otherwise. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import materialize_lookup, coerce_text
from footfall.llm.identifiers import (
    IDENTIFIERS,
    find_identifier_spans,
    to_labelled_span,
)
from footfall.llm.spans import find_all, extract_gaps, let, replace_spans
from footfall.runtime import materialize

TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REMOVED = "[REMOVED]"


@dataclass(frozen=True)
class RedactionPolicy:
    """Thresholds that control which terms are redacted and how.

    A term is redacted once its disclosure reaches ``max_disclosure``, where 1 identifies the
    entity. It co-occurs with an entity if it is part of it or within ``context_terms`` of it. It
    must do so in ``min_contexts`` documents whose terms differ anywhere in the text; otherwise any
    rare word next to a single mention, or in duplicates of its document, would appear to identify
    the entity. A generalised term keeps ``stem_length`` characters.
    """

    max_disclosure: float = 0.8
    context_terms: int = 8
    min_contexts: int = 3
    stem_length: int = 2


def find_sensitive_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each lowercased ``term`` to redact, with its ``disclosure`` and ``replacement``."""
    texts = _select_keyed_texts(docs)
    doc_count = F.lit(max(docs.count(), 1))
    vocabulary = materialize(
        _explode_terms(texts).groupBy("term").agg(F.count("*").alias("with_term")),
        "vocabulary",
    ).withColumn("stem", F.substring("term", 1, policy.stem_length))
    mentions = materialize(_extract_mentions(texts, policy.context_terms), "mentions")

    information_content = F.log(doc_count / F.count_distinct("row"))
    entities = mentions.groupBy("entity").agg(information_content.alias("information"))
    cooccurrences = (
        mentions.select("entity", "row", "wording", F.explode("context").alias("term"))
        .groupBy("entity", "term", "row")
        .agg(F.min("wording").alias("wording"))
        .groupBy("entity", "term")
        .agg(F.count("*").alias("with_both"), F.count_distinct("wording").alias("ways"))
        .filter(F.col("ways") >= policy.min_contexts)
    )
    mutual_information = F.col("information") + F.log(
        F.col("with_both") / F.col("with_term")
    )
    sensitive_terms = (
        cooccurrences.join(entities, "entity")
        .join(vocabulary, "term")
        .withColumn("disclosure", F.try_divide(mutual_information, "information"))
        .filter(F.col("disclosure") >= policy.max_disclosure)
        .groupBy("term", "stem")
        .agg(
            F.max("disclosure").alias("disclosure"),
            F.min("information").alias("information"),
        )
    )

    # Upper bound on what a stem discloses: it is at least as frequent as its most frequent term,
    # and discloses no more than its own information content.
    stems = vocabulary.groupBy("stem").agg(
        F.log(doc_count / F.max("with_term")).alias("at_most")
    )
    is_safe = F.col("at_most") < policy.max_disclosure * F.col("information")
    replacement = F.when(is_safe, F.concat("stem", F.lit("*"))).otherwise(REMOVED)
    return sensitive_terms.join(stems, "stem").select(
        "term", "disclosure", replacement.alias("replacement")
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    spans: str | None = None,
) -> DataFrame:
    """Redact identifiers and sensitive terms throughout each ``text``, leaving the rest unchanged.

    If ``spans`` names a column, it is added or replaced. It lists the redacted spans, each with its
    ``kind``, ``start``, ``end`` and ``replacement``, sorted by start and then kind. Overlapping
    spans are replaced as one. A null or empty text is unchanged and has no spans. Every row is kept
    and counted, including duplicates and rows with a null id.
    """
    sensitive_terms = materialize_lookup(
        find_sensitive_terms(docs, policy).drop("disclosure"), "revealing-terms"
    )
    grouped_terms = (
        _explode_terms(_select_keyed_texts(docs))
        .join(sensitive_terms, "term")
        .groupBy("key")
    )
    terms_by_key = grouped_terms.agg(
        F.collect_set(F.struct("term", "replacement")).alias("hidden")
    )

    rows = docs.select(*_keyed_text(), F.struct("*").alias("row"))
    rows_with_terms = rows.join(
        materialize_lookup(terms_by_key, "hidden-terms"), "key", "left"
    )
    text = F.col("text")
    all_spans = F.sort_array(
        F.concat(find_identifier_spans(text), _find_term_spans(text, F.col("hidden")))
    )

    def redact_row(row_spans: Column) -> Column:
        redacted_text = F.when(
            F.size(row_spans) > 0, replace_spans(text, row_spans)
        ).otherwise(F.col("row.text"))
        row = F.col("row").withField("text", redacted_text)
        output_spans = F.transform(
            row_spans, lambda span: span.dropFields("order", "value")
        )
        return row.withField(spans, output_spans) if spans else row

    return rows_with_terms.select(F.inline(F.array(let(all_spans, redact_row))))


def _keyed_text() -> list[Column]:
    """Return a hash join key and the text. Collisions only add extra terms to search for."""
    return [F.xxhash64("text").alias("key"), coerce_text().alias("text")]


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*_keyed_text())


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _explode_terms(texts: DataFrame) -> DataFrame:
    return texts.select(
        "key", F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
    )


def _extract_mentions(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each mention of an ``entity``, with its ``row`` id and ``context`` terms.

    ``wording`` is a hash of all terms in the text, so a shared name or signature does not make two
    texts duplicates. A context window stops at the next identifier, so the output grows linearly
    with text length rather than with the number of pairs.
    """
    text = F.col("text")

    def build_mentions(spans: Column, gaps: Column) -> Column:
        def build_mention(terms_hash: Column, span: Column, index: Column) -> Column:
            before = F.reverse(F.slice(F.reverse(F.get(gaps, index)), 1, window_size))
            after = F.slice(F.get(gaps, index + 1), 1, window_size)
            context = F.concat(before, _extract_terms(span["value"]), after)
            entity = F.xxhash64(
                span["kind"], F.array_join(_extract_terms(span["value"]), "")
            )
            return F.struct(
                entity.alias("entity"),
                terms_hash.alias("wording"),
                context.alias("context"),
            )

        return let(
            F.xxhash64(_extract_terms(text)),
            lambda terms_hash: F.transform(
                spans, lambda span, index: build_mention(terms_hash, span, index)
            ),
        )

    def spans_to_mentions(spans: Column) -> Column:
        gaps = F.transform(extract_gaps(text, spans), _extract_terms)
        return F.when(
            F.size(spans) > 0, let(gaps, lambda terms: build_mentions(spans, terms))
        )

    texts_with_ids = texts.withColumn("row", F.monotonically_increasing_id())
    return texts_with_ids.select(
        "row", F.inline(let(find_identifier_spans(text), spans_to_mentions))
    )


def _find_term_spans(text: Column, sensitive_terms: Column) -> Column:
    """Return the spans of any ``sensitive_terms`` (``term``, ``replacement``) in ``text``."""

    def find_spans(replacements: Column) -> Column:
        def to_span(match: Column) -> Column:
            replacement = F.try_element_at(replacements, F.lower(match["value"]))
            return to_labelled_span(match, len(IDENTIFIERS), TERM_KIND, replacement)

        spans = F.transform(find_all(text, TERM_PATTERN), to_span)
        return F.filter(spans, lambda span: span["replacement"].isNotNull())

    return F.when(
        sensitive_terms.isNotNull(),
        let(F.map_from_entries(sensitive_terms), find_spans),
    ).otherwise(F.array())
