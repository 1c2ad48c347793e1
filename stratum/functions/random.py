"""Keyed random draws that do not depend on partitioning.

``rand(seed)`` depends on which task a row lands in, so a re-partitioned or
re-tried job would draw different numbers. Every draw here is a pure function
of a seed, a tag naming the purpose of the draw and the row's own keys, so the
same data and seed give the same result under any partitioning, retry or
executor loss.

Two flavours:

* ``keyed_uniform`` hashes ``'seed:tag:key...'`` with MD5 and reads the first
  13 hex digits, which SQL engines without Spark's hash functions can
  reproduce exactly (used for splits and samples that have SQL oracles).
* ``fast_uniform`` uses ``xxhash64`` of the same inputs; it is much cheaper and
  is used for per-element tensor noise where millions of draws are needed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.scalar import col_of

_TWO_52 = float(2 ** 52)
_TWO_53 = float(2 ** 53)


def keyed_uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """Uniform draw in (0, 1): (h + 0.5) / 2^52, h = first 13 hex digits of md5."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), *[col_of(k).cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def fast_uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """Uniform draw in (0, 1) from the top 53 bits of xxhash64."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col_of(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def element_uniforms(rows: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The draws of ``fast_uniform`` whose last key is an int, here the place of an
    element in its row, from the ``xxhash64`` of all keys before it."""
    u = np.uint64
    h = (rows + u(0x27D4EB2F165667C9)) ^ (places.astype(u) * u(0x9E3779B185EBCA87))
    h = (h << u(23) | h >> u(41)) * u(0xC2B2AE3D27D4EB4F) + u(0x165667B19E3779F9)
    h = (h ^ h >> u(33)) * u(0xC2B2AE3D27D4EB4F)
    h = (h ^ h >> u(29)) * u(0x165667B19E3779F9)
    return (((h ^ h >> u(32)) >> u(11)).astype(float) + 0.5) / _TWO_53


def box_muller(u1: Column, u2: Column) -> Column:
    """Standard normal from two independent uniforms in (0, 1)."""
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_normal(seed: int, tag: str, *keys: str | Column, fast: bool = False) -> Column:
    draw = fast_uniform if fast else keyed_uniform
    return box_muller(draw(seed, f"{tag}#1", *keys), draw(seed, f"{tag}#2", *keys))
