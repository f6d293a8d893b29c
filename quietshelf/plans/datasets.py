"""The pipeline from the sources to the master dataset, shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame

from quietshelf import schemas
from quietshelf.analysis import ratings
from quietshelf.analysis.dashboard import build_bi_extract
from quietshelf.analysis.master import master_dataset
from quietshelf.analysis.patterns import clean_genres
from quietshelf.cleaning import catalog, community
from quietshelf.operators.shaping import add_missing_columns
from quietshelf.sources.inputs import Inputs


class Datasets(Inputs):
    """Datasets derived from an input directory. All are lazily evaluated and none is persisted."""

    def raw(self, name: str) -> DataFrame:
        """Read a source, adding any missing columns of its declared schema as nulls."""
        return add_missing_columns(self.read(name), schemas.SOURCES[name])

    @cached_property
    def raw_ratings(self) -> DataFrame:
        """All raw ratings, including implicit and invalid records."""
        return self.raw("reader_ratings")

    @cached_property
    def books(self) -> DataFrame:
        """The cleaned catalog: one row per book key."""
        return catalog.clean_books(self.read("catalog_books"))

    @cached_property
    def community_books(self) -> DataFrame:
        """The community book records with a usable ISBN."""
        return community.clean_community_books(self.raw("community_books"))

    @cached_property
    def ratings(self) -> DataFrame:
        """The explicit ratings with a usable ISBN."""
        return community.clean_ratings(self.raw_ratings)

    @cached_property
    def users(self) -> DataFrame:
        """The cleaned reader records; a reader may have multiple rows."""
        return community.clean_users(self.raw("readers"))

    @cached_property
    def genres(self) -> DataFrame:
        """The cleaned genres: one row per ISBN and genre."""
        return clean_genres(self.raw("book_genres"))

    @cached_property
    def community(self) -> DataFrame:
        """Community rating statistics per book. The median is omitted because no join needs it."""
        return ratings.compute_rating_moments(self.ratings)

    @cached_property
    def demographics(self) -> DataFrame:
        """Rating mean and count per ISBN and age group."""
        enriched_df = ratings.with_reader_trait(
            self.raw_ratings, self.users, "age_group"
        )
        return ratings.demographic_ratings(enriched_df)

    @cached_property
    def master(self) -> DataFrame:
        """The master dataset, unsorted."""
        return master_dataset(self.books, self.community)

    @cached_property
    def extract(self) -> DataFrame:
        """The dashboard extract."""
        return build_bi_extract(self.master)

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The DataFrames for the four published tables, keyed by table name."""
        return {
            "books": self.books,
            "community_ratings": ratings.community_ratings(self.ratings),
            "users": self.users,
            "demographic_ratings": self.demographics,
        }
