"""The ordinal scale: its labels, word forms and the tokens that mean 'missing'."""

from __future__ import annotations

from dataclasses import dataclass, field

# Word forms of the five-point scale and the rating each stands for.
DEFAULT_ALIASES: dict[str, int] = {
    "vneg": 0,
    "very negative": 0,
    "neg": 1,
    "negative": 1,
    "neu": 2,
    "neutral": 2,
    "pos": 3,
    "positive": 3,
    "vpos": 4,
    "very positive": 4,
}

# Label spellings (after stripping and lower-casing) that mean "no label".
MISSING_LABELS: tuple[str, ...] = ("", "?", "nan", "none", "missing")

# Whole-field values that a CSV export uses for a missing value; they are read
# as NULL in every column, text included.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class Scale:
    """An ordered rating scale 0..K-1 with its word aliases."""

    k: int = 5
    aliases: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_ALIASES))

    @property
    def labels(self) -> list[int]:
        return list(range(self.k))

    @property
    def low(self) -> int:
        return 0

    @property
    def high(self) -> int:
        return self.k - 1

    @property
    def threshold_names(self) -> list[str]:
        return [f"t{j}_{j + 1}" for j in range(self.k - 1)]


DEFAULT_SCALE = Scale()
