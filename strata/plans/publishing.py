"""Patient counts fit for publication: small groups are hidden, and so is what would give them away."""

from __future__ import annotations

from fractions import Fraction
from itertools import compress, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.layout import CLINICAL_LAYOUT, Layout
from strata.plans import inputs

SMALLEST = 5  # patients of a group that may be shown


class Known:
    """What follows from shown counts by adding and subtracting.

    A count is the set of its finest groups, as a vector of zeros and ones. It follows
    from others if it is a combination of their vectors.
    """

    def __init__(self) -> None:
        self.shown: dict[int, dict[int, Fraction]] = {}

    def rest(self, vector: dict[int, Fraction]) -> dict[int, Fraction]:
        """What of a vector the shown counts leave open, its first entry being 1; empty if nothing."""
        vector = dict(vector)
        for place in sorted(self.shown):
            if factor := vector.get(place):
                for i, value in self.shown[place].items():
                    vector[i] = vector.get(i, Fraction(0)) - factor * value
        vector = {i: value for i, value in vector.items() if value}
        lead = vector[min(vector)] if vector else 1
        return {i: value / lead for i, value in vector.items()}

    def show(self, rest: dict[int, Fraction]) -> None:
        if rest:
            self.shown[min(rest)] = rest


def hidden_cells(cells: dict[tuple, int], parts: dict[tuple, list[int]], smallest: int = SMALLEST) -> set[tuple]:
    """The cells to hide so that no count below ``smallest`` follows from the others.

    ``parts`` gives the finest groups of each cell. Cells are shown one by one, totals
    first, unless a small count would then follow, so none is hidden needlessly.
    """
    known = Known()
    vectors = {cell: {i: Fraction(1) for i in places} for cell, places in parts.items()}
    small = [cell for cell, n in cells.items() if n < smallest]
    open_parts = [known.rest(vectors[cell]) for cell in small]
    hidden = set(small)
    for cell in sorted((c for c in cells if cells[c] >= smallest), key=lambda c: (-len(parts[c]), -cells[c], str(c))):
        rest = known.rest(vectors[cell])
        if rest and rest in open_parts:
            hidden.add(cell)
        elif rest:
            known.show(rest)
            open_parts = [known.rest(part) for part in open_parts]
    return hidden


def published_cube(rows: DataFrame, columns: list[str], smallest: int = SMALLEST) -> DataFrame:
    """Counts by all ``columns`` and every subset of them, small ones hidden.

    ``summed`` names the columns summed over. Null is a value of its own. The columns
    hold codes, so the few hundred counts are judged on the driver.
    """
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*columns).schema]
    finest = [(tuple(row[:-1]), row[-1]) for row in rows.groupBy(*columns).agg(F.count(F.lit(1))).collect()]
    cells: dict[tuple, int] = {}
    parts: dict[tuple, list[int]] = {}
    for summed in product((False, True), repeat=len(columns)):
        for i, (values, n) in enumerate(finest):
            cell = (tuple(None if s else v for s, v in zip(summed, values)), ",".join(compress(columns, summed)))
            cells[cell] = cells.get(cell, 0) + n
            parts.setdefault(cell, []).append(i)
    hidden = hidden_cells(cells, parts, smallest)
    told = [(*values, summed, None if (values, summed) in hidden else n) for (values, summed), n in cells.items()]
    return rows.sparkSession.createDataFrame(told, ", ".join([*kinds, "summed string", "records long"]))


def cohort_cube_hidden_cells(spark: SparkSession, data_dir: str, smallest: int = SMALLEST, layout: Layout = CLINICAL_LAYOUT) -> DataFrame:
    """Patient counts by age band, gender and embolism with all totals, small groups hidden."""
    gold = inputs.gold(spark, data_dir, layout, columns=[layout.age, layout.category, layout.label])
    renamed = gold.select(F.col(layout.age).alias("age_band"), F.col(layout.category).alias("gender"), F.col(layout.label).alias("label"))
    return published_cube(renamed, renamed.columns, smallest)
