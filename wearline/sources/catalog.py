"""Mapping between subsets and their log files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from wearline.operators.lookups import collect_bounded

TRAIN = "train"
TEST = "test"
LABELS = "rul"


class SubsetFiles(NamedTuple):
    """File names of a subset's run-to-failure log, in-service log and in-service RUL labels."""

    subset: str
    train_file: str
    test_file: str
    rul_file: str

    def file_name(self, split: str) -> str:
        return {TRAIN: self.train_file, TEST: self.test_file, LABELS: self.rul_file}[
            split
        ]


def _lookup_by_file_name(mapping: Mapping[str, str]) -> Column:
    keys, values = (
        lit(list(items)).cast("array<string>")
        for items in (mapping.keys(), mapping.values())
    )
    return try_element_at(map_from_arrays(keys, values), col("file_name"))


@dataclass(frozen=True)
class Catalog:
    """Registry of known subsets. File names are matched exactly, so renamed copies and backups are never read."""

    entries: tuple[SubsetFiles, ...]

    @classmethod
    def standard(cls) -> Catalog:
        """Return the catalog of subsets FD001 to FD004 with their standard file names."""
        names = (f"FD{number:03d}" for number in range(1, 5))
        return cls(
            tuple(
                SubsetFiles(n, f"train_{n}.txt", f"test_{n}.txt", f"RUL_{n}.txt")
                for n in names
            )
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Catalog:
        return cls(
            tuple(
                sorted(
                    SubsetFiles(*row)
                    for row in collect_bounded(
                        df.select(*SubsetFiles._fields), "subsets"
                    )
                )
            )
        )

    @property
    def subsets(self) -> list[str]:
        return [entry.subset for entry in self.entries]

    def only(self, subsets: Iterable[str]) -> Catalog:
        """Return a catalog restricted to `subsets`, raising `KeyError` if any is unknown."""
        requested = set(subsets)
        unknown = sorted(requested.difference(self.subsets))
        if unknown:
            raise KeyError(
                f"Unknown subset {', '.join(unknown)}; known are {', '.join(self.subsets)}"
            )
        return Catalog(
            tuple(entry for entry in self.entries if entry.subset in requested)
        )

    def holds(self, splits: Sequence[str]) -> Column:
        """Return a predicate matching rows whose `file_name` is in the catalog for one of `splits`."""
        return col("file_name").isin(
            [entry.file_name(split) for entry in self.entries for split in splits]
        )

    def select(self, lines: DataFrame, splits: Sequence[str]) -> DataFrame:
        return lines.where(self.holds(splits))

    def tag(self, lines: DataFrame, splits: Sequence[str] = (TRAIN, TEST)) -> DataFrame:
        """Filter lines with `select` and add each file's `subset` and `split` as columns."""
        files = [
            (entry.file_name(split), entry.subset, split)
            for entry in self.entries
            for split in splits
        ]
        return self.select(lines, splits).withColumns(
            {
                "subset": _lookup_by_file_name(
                    {name: subset for name, subset, _ in files}
                ),
                "split": _lookup_by_file_name(
                    {name: split for name, _, split in files}
                ),
            }
        )


@dataclass(frozen=True)
class PassthroughCatalog:
    """A `Catalog` substitute that treats every input file as a log, regardless of its name.

    All files are assigned to `subset`; if it is unset, the file name is used as the subset. The split is always
    the first one requested.
    """

    subset: str | None = None

    def tag(self, lines: DataFrame, splits: Sequence[str] = (TRAIN, TEST)) -> DataFrame:
        subset = lit(self.subset) if self.subset else col("file_name")
        return lines.withColumns({"subset": subset, "split": lit(splits[0])})
