"""Business rules for people records: age eligibility, age bands and name normalization."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.csv_fields import null_if_empty
from quayside.functions.ranges import band


@dataclass(frozen=True)
class AgeRules:
    """The minimum age for the people table and the bands that replace the numeric age."""

    min_age: int = 25
    edges: tuple[int, ...] = (35, 50)
    labels: tuple[str, ...] = ("young", "middle-aged", "senior")

    @property
    def all_labels(self) -> tuple[str, ...]:
        """All band labels, starting with an extra one for ages below ``min_age``."""
        return (f"under-{self.min_age}", *self.labels)

    def admits(self, age: Column) -> Column:
        return age >= self.min_age

    def band(self, age: Column) -> Column:
        """Return the band label for an age already known to be at least ``min_age``."""
        return band(age, self.edges, self.labels)

    def band_of_any(self, age: Column) -> Column:
        """Return the band label from ``all_labels`` for any age, including those below ``min_age``."""
        return band(age, (self.min_age, *self.edges), self.all_labels)


DEFAULT_AGE_RULES = AgeRules()


def fold_name(name: Column) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return null if the result is empty."""
    return null_if_empty(F.regexp_replace(F.trim(F.lower(name)), " {2,}", " "))


def given_name(name: Column) -> Column:
    """Return the first space-separated word of a name in lowercase, or null if there is none."""
    return null_if_empty(F.lower(F.substring_index(F.ltrim(name), " ", 1)))
