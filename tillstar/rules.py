"""Business rule tables of the retail warehouse.

Every value here is a parameter default: callers may pass their own
``RuleProfile``.  Two profiles ship with the library: ``CANONICAL`` (the
primary cleaning and star rules) and ``STAGING`` (the stricter, text-based
second profile that builds the star from the staging layer).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw country spellings mapped to normalised names (exact, case-sensitive).
COUNTRY_ALIASES: dict[str, str] = {
    "EIRE": "Ireland",
    "USA": "United States",
    "RSA": "South Africa",
    "Unspecified": "Unknown",
    "": "Unknown",
}

HOME_COUNTRY = "United Kingdom"
UNKNOWN_COUNTRY = "Unknown"

# Normalised country names that belong to the 'Europe' sales region.
EUROPE_COUNTRIES: tuple[str, ...] = (
    "Austria", "Belgium", "Channel Islands", "Cyprus", "Czech Republic",
    "Denmark", "European Community", "Finland", "France", "Germany", "Greece",
    "Iceland", "Ireland", "Italy", "Lebanon", "Lithuania", "Malta",
    "Netherlands", "Norway", "Poland", "Portugal", "Spain", "Sweden",
    "Switzerland",
)

# Stock codes that are services (postage, fees, adjustments), not goods.
SERVICE_CODES: tuple[str, ...] = (
    "ADJUST", "ADJUST2", "AMAZONFEE", "B", "BANK CHARGES", "C2", "CRUK", "D",
    "DOT", "GIFT", "M", "MANUAL", "PADS", "POST", "S", "TEST001", "TEST002",
)

# Service codes of the staging profile (no GIFT, TEST001, TEST002, no short-code rule).
STAGING_SERVICE_CODES: tuple[str, ...] = (
    "POST", "DOT", "M", "MANUAL", "BANK CHARGES", "C2", "CRUK", "PADS",
    "AMAZONFEE", "ADJUST", "ADJUST2", "D", "S", "B",
)

# Product categories, first match wins; patterns are regular expressions
# searched in the upper-cased description (\b marks a word boundary).
CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("STORAGE", r"BAG|BASKET|BOX"),
    ("LIGHTING", r"LIGHT|LAMP|CANDLE|LANTERN"),
    ("KITCHEN", r"MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE|CUTLERY"),
    ("GIFT & STATIONERY", r"CARD|WRAP|GIFT|RIBBON|\bTAG\b|NOTEBOOK|PEN\b"),
    ("SEASONAL", r"CHRISTMAS|EASTER|VALENTINE|HALLOWEEN|ADVENT"),
    ("HOME DECOR", r"HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION|CUSHION|CANDLEHOLDER"),
    ("KIDS & TOYS", r"BABY|CHILD|KIDS|\bTOY\b|GAME|DOLL|PLAYHOUSE"),
    ("GARDEN", r"GARDEN|PLANT|FLOWER|GREENHOUSE"),
)

# The shorter keyword list of the staging profile: plain substrings, any case.
STAGING_CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("STORAGE", r"BAG|BASKET|BOX"),
    ("LIGHTING", r"LIGHT|LAMP|CANDLE|LANTERN"),
    ("KITCHEN", r"MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE"),
    ("GIFT & STATIONERY", r"CARD|WRAP|GIFT|RIBBON|TAG"),
    ("SEASONAL", r"CHRISTMAS|EASTER|VALENTINE|HALLOWEEN"),
    ("HOME DECOR", r"HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION"),
    ("KIDS & TOYS", r"BABY|CHILD|KIDS|TOY|GAME"),
    ("GARDEN", r"GARDEN|PLANT|FLOWER"),
)

SERVICE_CATEGORY = "SERVICE"
OTHER_CATEGORY = "OTHER"

# ABC cuts on the cumulative revenue share.
ABC_CUTS: tuple[float, float] = (0.80, 0.95)

# RFM segments, first match wins: (label, min R, max R, min F, max F).
RFM_SEGMENT_RULES: tuple[tuple[str, int, int, int, int], ...] = (
    ("Champions", 4, 5, 4, 5),
    ("Loyal", 1, 5, 4, 5),
    ("New", 4, 5, 1, 2),
    ("At risk", 1, 2, 3, 5),
    ("Dormant", 1, 2, 1, 2),
)
RFM_SEGMENT_DEFAULT = "Needs attention"

# k-means cluster names, lowest mean monetary first.
CLUSTER_NAMES: tuple[str, ...] = ("Low value", "Developing", "Stable", "VIP")

# Russian wording of the original reports, for locale="ru".
RU_MONTH_NAMES: tuple[str, ...] = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь", "Июль", "Август",
    "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)
RU_DAY_NAMES: tuple[str, ...] = (
    "Понедельник", "Вторник", "Среда", "Четверг", "Пятница", "Суббота", "Воскресенье",
)
RU_SEGMENT_NAMES: dict[str, str] = {
    "Champions": "Чемпионы",
    "Loyal": "Лояльные",
    "New": "Новички",
    "At risk": "В зоне риска",
    "Dormant": "Спящие",
    "Needs attention": "Требуют внимания",
}
RU_CLUSTER_NAMES: dict[str, str] = {
    "Low value": "Низкая ценность",
    "Developing": "Развивающиеся",
    "Stable": "Стабильные",
    "VIP": "VIP",
}

# Maximum text lengths of the warehouse columns, in characters.
MAX_LENGTHS: tuple[tuple[str, str, int], ...] = (
    ("dim_product", "stock_code", 32),
    ("dim_product", "description", 512),
    ("dim_product", "category", 64),
    ("dim_country", "country_name", 128),
    ("dim_country", "region", 32),
    ("dim_customer", "country", 128),
    ("fact_sales", "invoice_no", 32),
    ("dim_date", "month_name", 16),
    ("dim_date", "day_name", 16),
    ("dim_date", "ym", 7),
)

# Placeholder invoice number of fact lines whose raw invoice was missing.
MISSING_INVOICE = "<NA>"
GUEST_KEY = -1


@dataclass(frozen=True)
class RuleProfile:
    """One complete set of cleaning and star-building rules."""

    name: str
    country_aliases: dict[str, str] = field(default_factory=lambda: dict(COUNTRY_ALIASES))
    europe: tuple[str, ...] = EUROPE_COUNTRIES
    service_codes: tuple[str, ...] = SERVICE_CODES
    short_codes_are_service: bool = True
    category_rules: tuple[tuple[str, str], ...] = CATEGORY_RULES
    return_prefix: str = "C"


CANONICAL = RuleProfile(name="canonical")
STAGING = RuleProfile(
    name="staging",
    service_codes=STAGING_SERVICE_CODES,
    short_codes_are_service=False,
    category_rules=STAGING_CATEGORY_RULES,
)
