"""Classify free text using ordered keyword rules."""

from collections.abc import Sequence

from funnelworks.functions.sqltext import literal

# (keyword, group) pairs in order of precedence. Keywords are uppercase, like the input text.
Rules = Sequence[tuple[str, str]]

OTHER = "OTHER"

# Maps a prospect's self-reported source to a channel group.
CHANNEL_RULES: Rules = (
    ("FACEBOOK", "PAID_SOCIAL"),
    ("IG", "PAID_SOCIAL"),
    ("COLD CALL", "OUTBOUND"),
    ("MEDIA", "MEDIA"),
    ("YOUTUBE", "VIDEO"),
    ("GOOGLE", "SEARCH"),
    ("REFERRAL", "REFERRAL"),
    ("WORD OF MOUTH", "WOM"),
)

# Maps a deal's loss reason to a reason group.
REASON_RULES: Rules = (
    ("NO DEMO HELD", "NO_SHOW"),
    ("NO DECISION", "NO_DECISION"),
    ("NON-RESPONSIVE", "NO_DECISION"),
    ("PRICE", "PRICE"),
    ("POS", "POS_INTEGRATION"),
    ("MISSING FEATURES", "FEATURE_GAP"),
    ("NOT A DECISION MAKER", "NON_DM"),
    ("BAD FIT", "BAD_FIT"),
    ("LOST TO COMPETITOR", "COMPETITOR"),
)


def keyword_group(text: str, rules: Rules, default: str = OTHER) -> str:
    """Map text to the group of the first matching keyword. Null input yields null.

    Keywords match as literal substrings, so IG also matches CAMPAIGN.
    """
    cases = [(keyword, literal(group)) for keyword, group in rules]
    return first_match(text, cases, literal(default))


def first_match(text: str, cases: Sequence[tuple[str, str]], default: str) -> str:
    """Like `keyword_group`, but every keyword's result and the default are SQL expressions."""
    branches = " ".join(
        f"WHEN contains({text}, {literal(keyword)}) THEN {result}"
        for keyword, result in cases
    )
    return f"CASE {branches} WHEN {text} IS NOT NULL THEN {default} END"
