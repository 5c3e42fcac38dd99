"""PII masking driven by a per-column policy."""

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDACTED = "***"


class Mask(StrEnum):
    """Masking strategy for a PII column."""

    HASH = "hash"
    REDACT = "redact"
    DROP = "drop"


def mask_columns(
    df: DataFrame, policy: Mapping[str, Mask | str], salt: str
) -> DataFrame:
    """Hash, redact or drop the columns named in ``policy``, preserving nulls.

    Hashing is deterministic, so hashed columns can still be counted and joined. They are renamed so
    they are not mistaken for plaintext: ``email`` to ``email_hash``, ``user_id`` to ``user_hash``.
    A policy that names a missing column raises ``ValueError``, since a typo would leak data.
    """
    masks = {name: Mask(mask) for name, mask in policy.items()}
    if unknown_columns := sorted(set(masks) - set(df.columns)):
        raise ValueError(
            f"the policy names unknown columns: {', '.join(unknown_columns)}"
        )
    if not salt and Mask.HASH in masks.values():
        raise ValueError("hashing needs a salt")

    columns = []
    for name in df.columns:
        match masks.get(name):
            case None:
                columns.append(F.col(name))
            case Mask.HASH:
                digest = F.sha2(
                    F.concat(F.lit(f"{salt}:"), F.col(name).cast("string")), 256
                )
                columns.append(digest.alias(f"{name.removesuffix('_id')}_hash"))
            case Mask.REDACT:
                columns.append(F.when(F.col(name).isNotNull(), REDACTED).alias(name))
    return df.select(*columns)
