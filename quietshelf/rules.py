"""Business rules: thresholds, labels and keyword lists."""

from dataclasses import dataclass

UNKNOWN = "Unknown"

# Valid values. Ranges are inclusive.
CATALOG_RATING_RANGE = (0, 5)
READER_RATING_RANGE = (1, 10)
PAGE_RANGE = (10, 2000)
AGE_RANGE = (10, 100)
ISBN_LENGTHS = (10, 13)

# Fallback key for books without an ISBN: a prefix plus the truncated title and author.
FALLBACK_KEY_PREFIX = "COMP"
FALLBACK_TITLE_LENGTH = 30
FALLBACK_AUTHOR_LENGTH = 20

# Keyword in a publisher name -> canonical name. The first match takes precedence.
PUBLISHER_NAMES = (
    ("PENGUIN", "PENGUIN"),
    ("BLOOMSBURY", "BLOOMSBURY"),
    ("HARPER", "HARPERCOLLINS"),
    ("MACMILLAN", "MACMILLAN"),
    ("ORION", "ORION"),
    ("FABER", "FABER"),
    ("RANDOM HOUSE", "RANDOM HOUSE"),
    ("RANDOMHOUSE", "RANDOM HOUSE"),
)

# Keywords that identify a UK publisher by its canonical name.
UK_PUBLISHER_KEYWORDS = (
    "PENGUIN",
    "BLOOMSBURY",
    "HARPERCOLLINS",
    "MACMILLAN",
    "ORION",
    "FABER",
    "CANONGATE",
    "HACHETTE UK",
)

# Country values treated as the United Kingdom.
UK_COUNTRIES = ("UK", "UNITED KINGDOM", "ENGLAND", "SCOTLAND", "WALES")

# Age group -> exclusive upper bound. The youngest group also includes minors.
AGE_GROUPS = (
    ("18-25", 26),
    ("26-35", 36),
    ("36-50", 51),
    ("51-65", 66),
    ("66+", float("inf")),
)

# Minimum rating counts for reporting a mean per book, and per book and reader segment.
MIN_BOOK_VOTES = 10
MIN_GROUP_VOTES = 5

# Reader ratings use a 10-point scale; catalog ratings use a 5-point scale.
RATING_SCALE_RATIO = 2

# Minimum rating (10-point scale) for a reader to count as a fan of a book.
FAN_RATING = 8

# On the 5-point scale: a book underperforms if its community rating is below LOW_RATING, and
# community and catalog ratings disagree if they differ by more than NOTABLE_GAP.
LOW_RATING = 3.0
NOTABLE_GAP = 0.5

# Book categories.
HIDDEN_GEM = "Hidden Gem"
POPULAR_FAVORITE = "Popular Favorite"
UNDERPERFORMER = "Underperformer"
AVERAGE = "Average"
NO_CATEGORY = "No Category"


@dataclass(frozen=True)
class GemRule:
    """Thresholds for a hidden gem: a highly rated book with enough votes but few reviews.

    The ``Hidden Gem`` *category* always uses the default ``min_rating`` and ``max_reviews``. The
    hidden gems *list* for sales also applies ``min_votes``, and its thresholds are configurable.
    """

    min_rating: float = 4.0
    max_reviews: int = 500
    min_votes: int = 20


GEM_RULE = GemRule()

# Requires a higher rating, but allows more reviews and fewer votes.
TOP_RATED_GEM_RULE = GemRule(min_rating=4.25, max_reviews=1000, min_votes=15)
