"""Deterministic pseudo-random draws for building synthetic batches.

Every draw is a pure function of ``(seed, tag, key)``: an MD5 digest of the
three, read as a 60-bit integer. Results therefore do not depend on how rows
are partitioned, on task retries, or on the order rows arrive in, and the
same recipe can be evaluated by any SQL engine that has ``md5``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(seed: int | str, tag: str, *keys: Column) -> Column:
    """32 lower-case hex digits of ``md5(seed|tag|key...)``."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.coalesce(k.cast("string"), F.lit("")) for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def h(seed: int | str, tag: str, *keys: Column) -> Column:
    """A uniform integer in ``[0, 2**60)``: the first 15 hex digits of the digest."""
    return F.conv(F.substr(digest(seed, tag, *keys), F.lit(1), F.lit(15)), 16, 10).cast("bigint")


def uuid4_text(seed: int | str, tag: str, *keys: Column) -> Column:
    """A UUIDv4-shaped key: hex 8-4-4-4-12, version digit 4, variant 8/9/a/b."""
    d = digest(seed, tag, *keys)

    def part(start: int, length: int) -> Column:
        return F.substr(d, F.lit(start), F.lit(length))

    variant_pos = (F.conv(part(17, 1), 16, 10).cast("int") % 4) + 1
    variant = F.substr(F.lit("89ab"), variant_pos, F.lit(1))
    return F.concat(
        part(1, 8), F.lit("-"), part(9, 4), F.lit("-4"), part(14, 3), F.lit("-"),
        variant, part(18, 3), F.lit("-"), part(21, 12),
    )


def pick(values: Sequence[str], draw: Column) -> Column:
    """A uniform choice from a constant list."""
    idx = (draw % F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted_pick(values: Sequence[str], weights: Sequence[int], draw: Column) -> Column:
    """A choice with integer weights: ``draw % sum(weights)`` against running totals."""
    total = sum(weights)
    r = draw % F.lit(total)
    expr = None
    running = 0
    for v, w in zip(values[:-1], weights[:-1]):
        running += w
        expr = F.when(r < running, F.lit(v)) if expr is None else expr.when(r < running, F.lit(v))
    return expr.otherwise(F.lit(values[-1])) if expr is not None else F.lit(values[-1])


def uniform_int(lo: int, hi: int, draw: Column) -> Column:
    """A uniform integer in ``[lo, hi]``, both ends included."""
    return (F.lit(lo) + draw % F.lit(hi - lo + 1)).cast("bigint")


def pattern_code(prefix: str, digits: int, draw: Column) -> Column:
    """``prefix`` followed by ``digits`` random decimal digits, e.g. ``TXN########``."""
    return F.concat(F.lit(prefix), F.lpad((draw % F.lit(10**digits)).cast("string"), digits, "0"))


def date_between(start: Column, end: Column, draw: Column) -> Column:
    """A uniform date in ``[start, end]``."""
    span = F.datediff(end, start) + 1
    return F.date_add(start, (draw % span).cast("int"))
