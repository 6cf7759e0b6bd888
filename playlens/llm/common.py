"""Column expressions and readers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Inside a character class: the six ASCII white-space characters.
SPACE = r"\x20\x09-\x0D"
#: Stands for a missing document id where ids are compared; sorts last.
NO_ID = 2**63 - 1


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def apart(operate: Callable[[DataFrame], DataFrame], rows: DataFrame, used: list[str]) -> DataFrame:
    """``operate`` on the ``used`` columns alone, so that no other column can clash with its own.

    The others come back as they were, except that a result replaces a column of its name.
    """
    others = [c for c in rows.columns if c not in used]
    if not others:
        return operate(rows)
    own = [F.col(f"`{c}`") for c in rows.columns if c in used]
    done = operate(rows.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_other_columns")))
    new = [c for c in done.columns if c not in used and c != "_other_columns"]
    kept = [F.col(f"`{c}`") if c in used else F.col("_other_columns").getField(c).alias(c) for c in rows.columns if c not in new]
    return done.select(*kept, *new)


def on_texts(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator on documents see only ``doc_id`` and ``text``; see ``apart``."""
    @wraps(operator)
    def run(docs: DataFrame, *args: object, **options: object) -> DataFrame:
        return apart(lambda own: operator(own, *args, **options), docs, ["doc_id", "text"])

    return run


def in_fold(doc_id: str, folds: int, fold: int = 2) -> Column:
    """Whether crc32 of the id's text falls in a fold; false for a null id."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % folds == fold, F.lit(False))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    upper = "".join(map(chr, range(65, 91)))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
