"""Deterministic, hash-based random numbers and checksums that are unaffected by task retries or row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from slatewise.functions.text import named


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) determined by the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def checksum(df: DataFrame) -> Column:
    """Aggregate the rows of ``df`` into an order-independent checksum that is sensitive to duplicates."""
    hash_inputs = []
    for field in df.schema:
        column = named(field.name)
        is_nested = isinstance(
            field.dataType, ArrayType | MapType | StructType | VariantType
        )
        # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the null flag.
        hash_inputs += [column.isNull(), F.to_json(column) if is_nested else column]
    hash_sum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
    return F.md5(F.concat_ws(":", F.count("*").cast("string"), hash_sum.cast("string")))
