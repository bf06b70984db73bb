"""Configuration for price reconciliation."""

from dataclasses import dataclass

TOP_FRACTION = 0.2
SIMILARITY_CUTOFF = 0.6


@dataclass(frozen=True)
class PricingSettings:
    """Settings for matching listings to a catalog and labelling them.

    ``game_suffix`` is removed from a slug before it is compared with set names, ``cutoff`` is the
    minimum similarity for a match, and ``top_fraction`` is the fraction assigned to the top tier.
    ``legacy`` selects the rules of ``matching.price_printings_legacy``.
    """

    game_suffix: str = ""
    cutoff: float = SIMILARITY_CUTOFF
    top_fraction: float = TOP_FRACTION
    legacy: bool = False

    def __post_init__(self):
        if not 0 < self.cutoff <= 1:
            raise ValueError(f"cutoff must be above 0 and at most 1, not {self.cutoff}")
        if not 0 < self.top_fraction <= 1:
            raise ValueError(
                f"top_fraction must be above 0 and at most 1, not {self.top_fraction}"
            )
