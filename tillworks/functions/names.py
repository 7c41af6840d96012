"""Predicates for filtering jobs by name. Names are never trimmed and matching is always accent-sensitive."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower

from tillworks.functions.columns import ColumnOrName, as_column


def fold_case(col: ColumnOrName, ignore_case: bool = True) -> Column:
    """Normalize a name to Unicode lowercase for comparison if ``ignore_case`` is set."""
    return lower(col) if ignore_case else as_column(col)


def name_equals(col: ColumnOrName, value: str, ignore_case: bool = True) -> Column:
    """Match names equal to ``value``."""
    return fold_case(col, ignore_case) == fold_case(lit(value), ignore_case)


def name_contains(col: ColumnOrName, value: str, ignore_case: bool = True) -> Column:
    """Match names containing ``value`` as a literal substring; '%' and '_' are not wildcards."""
    return fold_case(col, ignore_case).contains(fold_case(lit(value), ignore_case))


def name_regex(col: ColumnOrName, pattern: str, ignore_case: bool = True) -> Column:
    """Match an unanchored Java regex with Unicode character classes and case folding. Only LF terminates a line."""
    return as_column(col).rlike(("(?idU)" if ignore_case else "(?dU)") + pattern)


def name_in_list(col: ColumnOrName, csv: str, ignore_case: bool = True) -> Column:
    """Match names in a comma-separated list. List items are trimmed and blank items are ignored."""
    items = filter(None, map(str.strip, csv.split(",")))
    return fold_case(col, ignore_case).isin(
        [fold_case(lit(item), ignore_case) for item in items]
    )


@dataclass(frozen=True)
class Selectors:
    """Criteria for selecting jobs by name. An empty string leaves a selector unset."""

    equals: str = ""
    contains: str = ""
    regex: str = ""
    in_list: str = ""
    ignore_case: bool = True

    def predicates(self, col: ColumnOrName) -> dict[str, Column]:
        """Return a predicate for each configured selector, keyed by its label."""
        selectors = {
            "equals": (name_equals, self.equals),
            "contains": (name_contains, self.contains),
            "regex": (name_regex, self.regex),
            "list": (name_in_list, self.in_list),
        }
        return {
            label: matcher(col, value, self.ignore_case)
            for label, (matcher, value) in selectors.items()
            if value
        }
