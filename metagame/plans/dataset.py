"""The staged tables of one dataset folder, defined once and shared by every job.

Each property is a lazy DataFrame; nothing runs until a job's result is written or collected.
Jobs that need several staged tables reuse the same plan objects, so Spark can reuse identical
shuffles inside one query plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from metagame.operators import catalog, decks, staging
from metagame.operators.documents import repeated_ids
from metagame.operators.joins import bounded_by
from metagame.session import prepare
from metagame.sources import tables


class StoredTables:
    """The tables that the dashboard reads, as the last refresh stored them. Player handles are hashed."""

    def __init__(self, tables_by_name: dict[str, DataFrame]):
        self.tournaments = tables_by_name["tournaments"]
        self.deck_cards = tables_by_name["deck_cards"]
        self.catalog = tables_by_name["card_catalog"]
        self.deck_results = tables_by_name["deck_results"]

    @cached_property
    def small_catalog(self) -> bool:
        return bounded_by(self.catalog)


class Dataset:
    """Raw and staged tables of the dataset folder ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        prepare(spark)
        self.spark = spark
        self.base_dir = base_dir

    def of_documents(self, docs: DataFrame) -> Dataset:
        """The staged tables of further documents, with a card catalog that covers both these and the delivered ones."""
        other = Dataset(self.spark, self.base_dir)
        other.docs = docs
        other.catalog = catalog.card_catalog(self.docs.unionByName(docs), self.card_pages)
        return other

    # Raw inputs.
    @cached_property
    def docs(self) -> DataFrame:
        return tables.tournament_docs(self.spark, self.base_dir)

    @cached_property
    def site_pages(self) -> DataFrame:
        return tables.site_pages(self.spark, self.base_dir)

    @cached_property
    def card_pages(self) -> DataFrame:
        return tables.card_pages(self.spark, self.base_dir)

    @cached_property
    def card_sets(self) -> DataFrame:
        return tables.card_sets(self.spark, self.base_dir)

    # Staged tables.
    @cached_property
    def repeated(self) -> DataFrame:
        """Ids of the tournaments delivered more than once, found once for all staged tables."""
        return repeated_ids(self.docs)

    @cached_property
    def tournaments(self) -> DataFrame:
        return staging.stage_tournaments(self.docs)

    @cached_property
    def deck_cards(self) -> DataFrame:
        return staging.stage_deck_cards(self.docs, self.repeated)

    @cached_property
    def matches(self) -> DataFrame:
        return staging.stage_matches(self.docs, self.repeated)

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog.card_catalog(self.docs, self.card_pages)

    @cached_property
    def small_catalog(self) -> bool:
        """Whether the catalog may be broadcast: it has at most one row per fetched card page."""
        return bounded_by(self.card_pages)

    @cached_property
    def seasons(self) -> DataFrame:
        return decks.tournament_seasons(decks.used_card_urls(staging.current_entries(self.docs, self.repeated)), self.catalog, self.card_sets, self.small_catalog)

    @cached_property
    def deck_contents(self) -> DataFrame:
        """Player decks with their items and copies."""
        return decks.deck_contents(staging.current_entries(self.docs, self.repeated))

    @cached_property
    def named_decks(self) -> DataFrame:
        """Player decks with their card names."""
        return self.deck_contents.drop("items", "tokens")

    @cached_property
    def player_decks(self) -> DataFrame:
        return self.named_decks.drop("names")

    @cached_property
    def player_records(self) -> DataFrame:
        return decks.player_records(self.matches)

    @cached_property
    def deck_results(self) -> DataFrame:
        return decks.deck_results(self.player_decks, self.player_records, self.seasons)
