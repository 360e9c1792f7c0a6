"""Feed profiles: the per-customer rules of the order intake.

Each order-form feed differs only in how it tells frozen (F) from dry (D)
items, how it cleans item codes and whether it overrides prices.  A profile
captures those rules so one job serves every feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

#: Code prefixes that mark frozen items in the standard feed.
STANDARD_PREFIXES = ("FR", "ZF", "FSI", "FF", "ZKF", "RMFR", "CH", "RMV")
#: The narrow feed lists RMVE where the standard one lists RMV.
NARROW_PREFIXES = ("FR", "ZF", "FSI", "FF", "ZKF", "RMFR", "CH", "RMVE")
#: The fixed-price feed adds RMVE, UN and JOFRBT to the standard list.
FIXED_PRICE_PREFIXES = STANDARD_PREFIXES + ("RMVE", "UN", "JOFRBT")
#: The oldest feeds knew only three frozen prefixes.
LEGACY_PREFIXES = ("FR", "ZF", "FSI")
#: The grid feed's frozen prefixes.
GRID_PREFIXES = ("FR", "FSI", "ZF", "RMFR", "RMVES")

#: Contract price of the fixed-price feed.
FIXED_PRICE = Decimal("154.80")


@dataclass(frozen=True)
class FeedProfile:
    """Rules of one packed-form feed.

    ``test_on`` is ``"code"`` or ``"name"``: the text the frozen prefixes are
    tested against.  ``code_mode`` is ``"no_spaces"`` (every space removed) or
    ``"strip20"`` (surrounding whitespace removed, cut to 20 characters).
    ``fixed_price`` replaces every form price; then a bad form price no
    longer rejects a submission.
    """

    name: str
    prefixes: tuple[str, ...] = STANDARD_PREFIXES
    test_on: str = "code"
    code_mode: str = "no_spaces"
    fixed_price: Decimal | None = None
    sheets: tuple[str, ...] | None = field(default=None)

    def for_sheets(self, sheets) -> "FeedProfile":
        """The same rules restricted to the given sheet names (exact match)."""
        return FeedProfile(self.name, self.prefixes, self.test_on, self.code_mode,
                           self.fixed_price, tuple(sheets))


STANDARD = FeedProfile("standard")
NARROW = FeedProfile("narrow", prefixes=NARROW_PREFIXES)
BY_NAME = FeedProfile("by_name", test_on="name")
FIXED_PRICE_FEED = FeedProfile("fixed_price", prefixes=FIXED_PRICE_PREFIXES,
                               fixed_price=FIXED_PRICE)
LEGACY = FeedProfile("legacy", prefixes=LEGACY_PREFIXES, test_on="name",
                     code_mode="strip20")

PROFILES = {p.name: p for p in (STANDARD, NARROW, BY_NAME, FIXED_PRICE_FEED, LEGACY)}
