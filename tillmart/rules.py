"""Business rules shared by all jobs: campaigns, bands, exclusions and labels."""

import tomllib
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

# Ages, recency and load timestamps use a fixed reference time so that reruns are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 9, 1)


@dataclass(frozen=True)
class Campaign:
    """One run of a marketing campaign. The start and end dates are inclusive."""

    name: str
    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"campaign {self.name} ends before it starts")

    @property
    def year(self) -> int:
        """The reporting year. A campaign that spans two years is attributed to the year in which it ends."""
        return self.last_day.year

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1


@dataclass(frozen=True)
class Band:
    """A labelled range from ``start`` (inclusive) to ``stop`` (exclusive). ``None`` means unbounded."""

    label: str
    start: int | Decimal | None = None
    stop: int | Decimal | None = None


# The marketing calendar: Chinese New Year, Children's Day, summer and the year-end holidays.
CAMPAIGNS = (
    Campaign("CNY", date(2021, 12, 26), date(2022, 2, 28)),
    Campaign("CNY", date(2022, 12, 26), date(2023, 1, 31)),
    Campaign("CNY", date(2023, 12, 26), date(2024, 2, 29)),
    Campaign("CD", date(2022, 5, 5), date(2022, 6, 9)),
    Campaign("CD", date(2023, 5, 10), date(2023, 6, 7)),
    Campaign("CD", date(2024, 5, 10), date(2024, 6, 7)),
    Campaign("SUMMER", date(2022, 6, 10), date(2022, 8, 31)),
    Campaign("SUMMER", date(2023, 6, 8), date(2023, 8, 31)),
    Campaign("SUMMER", date(2024, 6, 8), date(2024, 8, 31)),
    Campaign("HOLIDAY", date(2022, 11, 20), date(2022, 12, 25)),
    Campaign("HOLIDAY", date(2023, 11, 20), date(2023, 12, 25)),
    Campaign("HOLIDAY", date(2024, 11, 20), date(2024, 12, 25)),
)

# Low, middle and high price points. A price of zero or less has no band.
PRICE_BANDS = (
    Band("LPP", Decimal("0.01"), 300),
    Band("MPP", 300, 800),
    Band("HPP", 800, None),
)

# Age bands of members.
AGE_BANDS = (
    Band("<18", None, 18),
    Band("18-25", 18, 26),
    Band("26-30", 26, 31),
    Band("31-35", 31, 36),
    Band("36-40", 36, 41),
    Band("41-45", 41, 46),
    Band("46-50", 46, 51),
    Band("51-55", 51, 56),
    Band("56+", 56, None),
)

# Age bands of children. Age 13 has no band in previously published reports, and the gap is kept
# for comparability; start "13-17" at 13 to close it.
KID_AGE_BANDS = (
    Band("0-2", 0, 3),
    Band("3-5", 3, 6),
    Band("6-8", 6, 9),
    Band("9-12", 9, 13),
    Band("13-17", 14, 18),
    Band("18+", 18, None),
)

# Product lifecycle stages, in days since launch.
LIFE_STAGE_BANDS = (
    Band("before launch", None, 0),
    Band("launch quarter", 0, 91),
    Band("rest of first year", 91, 365),
    Band("second year", 365, 730),
    Band("older", 730, None),
)

# The product lines that make up the core range.
CORE_LINES = ("CITY", "NINJAGO", "MONKIE KID", "FRIENDS", "DREAMZZZ", "DUPLO")


@dataclass(frozen=True)
class Rules:
    """Configurable business rules that are not derived from the source tables."""

    excluded_distributors: tuple[str, ...] = ("LBR",)
    campaigns: tuple[Campaign, ...] = CAMPAIGNS
    adult_age: int = 13
    price_bands: tuple[Band, ...] = PRICE_BANDS
    age_bands: tuple[Band, ...] = AGE_BANDS
    kid_age_bands: tuple[Band, ...] = KID_AGE_BANDS
    life_stage_bands: tuple[Band, ...] = LIFE_STAGE_BANDS
    core_lines: tuple[str, ...] = CORE_LINES
    merged_tiers: tuple[tuple[str, str], ...] = (("VIP1", "VIP2"),)
    store_channel_marker: str = "SHOP"
    new_member_label: str = "SHOP纯新会员"
    existing_member_label: str = "SHOP存量会员"
    # The date range for which ``campaigns`` is complete, if it extends beyond the first and last campaign.
    calendar_start: date | None = None
    calendar_end: date | None = None

    @property
    def campaign_span(self) -> tuple[date | None, date | None]:
        """The earliest start date and latest end date across all campaigns."""
        boundary_dates = [
            day
            for campaign in self.campaigns
            for day in (campaign.first_day, campaign.last_day)
        ]
        return min(boundary_dates, default=None), max(boundary_dates, default=None)


DEFAULT_RULES = Rules()


def load_rules(path: str) -> Rules:
    """Load rules from a TOML file whose keys are the fields of ``Rules``. Omitted fields keep their defaults."""
    with open(path, "rb") as file:
        config = tomllib.load(file, parse_float=Decimal)
    try:
        return Rules(
            **{name: _parse_rule(name, value) for name, value in config.items()}
        )
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error


def _parse_rule(name: str, value: object) -> object:
    if name == "merged_tiers":
        return tuple(dict(value).items())
    if isinstance(getattr(DEFAULT_RULES, name, None), tuple):
        if not isinstance(value, list):
            raise TypeError(f"{name} must be a list")
        entry_cls = (
            Campaign
            if name == "campaigns"
            else Band if name.endswith("_bands") else None
        )
        return tuple(entry_cls(**entry) if entry_cls else entry for entry in value)
    return value
