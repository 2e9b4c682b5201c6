"""Sums of doubles that do not depend on the order or partitioning of the rows.

A task keeps each running sum as a few doubles whose exact sum is the exact
sum of all values so far (Shewchuk's expansions). Those parts are small
enough to shuffle, and adding the parts of all tasks with one rounding at
the end gives the same double however the rows were dealt. Any finite values
may be mixed, unlike in a decimal of fixed scale.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts kept per sum before those that became zero are dropped.
LOOSE_PARTS = 8

# Rows whose leading bits are summed at once, and how many bits those are: 2^22 numbers of 30 bits fit a double.
SLICE_ROWS = 1 << 22
SLICE_BITS = 30


class ExactSums:
    """Running sums of vectors of one width, without rounding."""

    def __init__(self, width: int):
        self.parts = np.zeros((0, width))

    def add(self, values: np.ndarray) -> None:
        carry = np.asarray(values, dtype=np.float64)
        for k, part in enumerate(self.parts):
            total = carry + part
            shifted = total - carry
            self.parts[k] = (carry - (total - shifted)) + (part - shifted)
            carry = total
        if carry.any():
            self.parts = np.vstack([self.parts, carry])
        if len(self.parts) > LOOSE_PARTS:
            zeros_first = np.argsort(self.parts != 0, axis=0, kind="stable")
            self.parts = np.take_along_axis(self.parts, zeros_first, axis=0)
            self.parts = self.parts[self.parts.any(axis=1)]

    def add_rows(self, rows: np.ndarray) -> None:
        """Add every row of a matrix: its numbers are cut into slices of bits whose column sums are exact."""
        if not np.isfinite(rows).all():
            for row in rows:
                self.add(row)
            return
        for start in range(0, len(rows), SLICE_ROWS):
            rest = np.array(rows[start : start + SLICE_ROWS], dtype=np.float64)
            while rest.any():
                _, exponent = np.frexp(np.abs(rest).max())
                unit = np.ldexp(1.0, max(int(exponent) - SLICE_BITS, -1074))
                leading = np.trunc(rest / unit) * unit
                self.add(leading.sum(axis=0))
                rest -= leading

    def columns(self) -> list[np.ndarray]:
        """The parts of each sum."""
        return [column[column != 0] for column in self.parts.T]


def rounded_total(parts: np.ndarray) -> float:
    """The sum of ``parts``, rounded once; infinite or NaN if a part is."""
    return math.fsum(parts) if np.isfinite(parts).all() else float(np.sum(parts))


def total_of(parts: str) -> Column:
    """The rounded sum of all parts in the column ``parts``, an array with one short array of parts a task."""

    def totals(arrays: pd.Series) -> pd.Series:
        return arrays.map(rounded_total).astype("float64")

    return F.pandas_udf(totals, "double")(F.flatten(parts))
