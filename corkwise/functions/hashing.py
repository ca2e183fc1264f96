"""Hash expressions for reducing shuffle size and generating deterministic pseudorandom numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT = "fingerprint"


def fingerprint(*columns: str) -> Column:
    """Return the first 128 bits of the SHA-256 of the columns, as the binary column `FINGERPRINT`.

    Use these 16 bytes to compare rows when their text is not needed downstream. The probability of
    any collision among a trillion distinct rows is about 1e-15, and second-preimage attacks are
    infeasible.
    """
    # Length-prefix each value and encode null as '-', so distinct rows serialize differently.
    string_exprs = [f"string(`{column}`)" for column in columns]
    encoded = ", ".join(
        f"coalesce(string(octet_length({expr})), '-'), {expr}" for expr in string_exprs
    )
    return F.expr(f"substr(unhex(sha2(concat_ws(':', {encoded}), 256)), 1, 16)").alias(
        FINGERPRINT
    )


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
