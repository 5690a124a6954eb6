"""Label expressions for the mart, shared by batch and streaming jobs."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmart.functions.conditions import is_guest
from tillmart.functions.dates import campaign_window
from tillmart.rules import Band, Rules

GUEST = "non_member"
NO_CAMPAIGN = "OTHERS"
MIXED_SEGMENT = "both_kids_and_adult"

# Matches leading spaces, an integer and an optional fraction, as in "18+", "6-12" or "1 1/2+".
_AGE_MARK_PATTERN = r"^ *([0-9]+)(?: ([0-9]+)/([0-9]+))?"


def first_matching_label(
    cases: Iterable[tuple[Column, str]], default: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    case_expr = F.when(F.lit(False), "")
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def decode(
    column: str,
    labels: Iterable[tuple[int | str, str]],
    default: Column | str | None = None,
) -> Column:
    return first_matching_label(
        ((F.col(column) == code, label) for code, label in labels), default
    )


def band_label(
    value: Column, bands: Sequence[Band], default: str | None = None
) -> Column:
    def is_in_band(band: Band) -> Column:
        meets_lower_bound = (
            value.isNotNull() if band.start is None else value >= band.start
        )
        return (
            meets_lower_bound
            if band.stop is None
            else meets_lower_bound & (value < band.stop)
        )

    return first_matching_label(
        ((is_in_band(band), band.label) for band in bands), default
    )


def yes_no_flag(condition: Column) -> Column:
    """Return 'Y' if the condition is true, and 'N' if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def flags(*columns: str) -> list[Column]:
    """Convert boolean columns to 'Y'/'N' flags, keeping their names."""
    return [yes_no_flag(F.col(name)).alias(name) for name in columns]


def member_label_or_guest(label: Column) -> Column:
    """Return a member attribute as a string, or ``GUEST`` for lines without a member."""
    return F.when(is_guest(), GUEST).otherwise(label.cast("string"))


def sale_type() -> Column:
    return member_label_or_guest(F.lit("member"))


def cohort(is_new: Column) -> Column:
    return member_label_or_guest(
        F.when(is_new, "new_member").when(~is_new, "existing_member")
    )


def campaign(rules: Rules) -> Column:
    return F.coalesce(
        campaign_window(F.col("txn_date"), rules).campaign, F.lit(NO_CAMPAIGN)
    )


def gender() -> Column:
    return decode("gender_code", [(0, "gender_unknown"), (1, "male"), (2, "female")])


def tier(rules: Rules) -> Column:
    return decode("tier_code", rules.merged_tiers, F.col("tier_code"))


def age_in_run_year(birthday: Column | str, run_time: datetime) -> Column:
    """Return the age a person reaches in the year of ``run_time``."""
    return run_time.year - F.year(birthday)


def shopper_segment(bought_adult: Column, bought_kids: Column) -> Column:
    return first_matching_label(
        [
            (bought_adult & bought_kids, MIXED_SEGMENT),
            (bought_adult, "only_adult"),
            (bought_kids, "only_kids"),
        ]
    )


def minimum_age(age_mark: Column | str) -> Column:
    """Parse the leading age of a free-text age rating, or return null. Fractions with a zero denominator are ignored."""
    integer_part, numerator, denominator = (
        F.regexp_extract(age_mark, _AGE_MARK_PATTERN, group).try_cast("double")
        for group in (1, 2, 3)
    )
    return integer_part + F.nanvl(
        F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)), F.lit(0.0)
    )
