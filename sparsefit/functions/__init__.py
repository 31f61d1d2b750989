"""Column expressions shared by the readers, operators and training jobs.

Everything here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as separators in sparse-format text: space, tab, LF, VT, FF, CR.
WHITESPACE = "[ \\t\\n\\u000B\\f\\r]"

# A finite decimal number: optional sign, digits with optional fraction (or a
# leading-dot fraction), optional exponent.  Examples: 1  +0.41  -4.1e-01  .5
DECIMAL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"

# One feature token of sparse-format text: <index>:<value>.
FEATURE_TOKEN = "^[0-9]+:" + DECIMAL + "$"

LABEL_TOKEN = "^" + DECIMAL + "$"

# Byte order mark that may open a text file.
BOM = "\ufeff"


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def draw_position(seed: Column, rnd: Column, block: Column, step: Column, size: Column) -> Column:
    """Reproducible uniform draw of a position in ``0..size-1``.

    The draw is the first eight hexadecimal digits of the MD5 digest of the text
    ``"<seed>:<round>:<block>:<step>"``, read as an unsigned 32-bit integer,
    modulo the block size.  The same rule is easy to evaluate in Python or any
    SQL engine, so unconverged fits can be reproduced exactly elsewhere.
    """
    text = F.concat_ws(":", seed.cast("string"), rnd.cast("string"), block.cast("string"), step.cast("string"))
    word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(word, size.cast("bigint"))


def soft_threshold_step(z: Column, q: Column, n: Column, lam: Column, eta: Column, sigma: Column) -> Column:
    """Proximal coordinate value ``sign(z)·max(|z| − nλη, 0) / (σq + nλ(1 − η))``."""
    shrunk = F.greatest(F.abs(z) - n * lam * eta, F.lit(0.0))
    return F.signum(z) * shrunk / (sigma * q + n * lam * (F.lit(1.0) - eta)) + F.lit(0.0)
