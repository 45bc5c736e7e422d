"""A persisted vector index that syncs incrementally from a keyed source table on demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, sha2, when

from reviewlake.functions.vectors import EMBEDDING_COL
from reviewlake.models.inference import Embedder, get_embedder_name
from reviewlake.operators.changes import IS_DELETE, VERSION
from reviewlake.operators.ordered import top_n_per_key
from reviewlake.operators.search import SearchSpec, nearest
from reviewlake.operators.sieve import candidates
from reviewlake.session import materialize
from reviewlake.sources.keyed import KeyedTable
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import Backlog, TableSpec

FEATURE_INDEX = "car_features_index"
DESCRIPTION = "automated_description"
HIT_COLUMNS = ("car_name", "car_msrp", DESCRIPTION)

EMBEDDED_IN = "embedded_in"
_TEXT_HASH = "text_hash"
_SOURCE_VERSION = "source_version"


class VectorIndex:
    """A table storing each source row's key, result columns and the embedding of one text column.

    A text hash is stored for change detection, and `embedded_in` records the index version that last embedded
    the row. Texts that produce no embedding are kept as non-searchable rows so they are not retried. Deleted keys
    are kept as tombstones with their source version, so late-arriving older writes cannot restore them.
    The index is pinned to the embedding model that built it and rejects any other model.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        key: str,
        text: str,
        embedder: Embedder,
        columns: Sequence[str] = (),
    ):
        self.table = KeyedTable(
            lake,
            TableSpec(name, f"Embeddings of {text} by {key}.", key=(key,), wide=True),
        )
        self.key = key
        self.text = text
        self.embedder = embedder
        self.columns = list(columns)
        self._inputs = list(dict.fromkeys((key, *columns, text)))

    def rows(self) -> DataFrame:
        """Read the searchable rows, which are those with a non-null embedding."""
        self.require_own_embedder()
        return (
            self.table.read()
            .filter(isnotnull(EMBEDDING_COL))
            .drop(_TEXT_HASH, _SOURCE_VERSION)
        )

    def require_own_embedder(self) -> None:
        """Pin the embedding model on first use, and raise `ValueError` if a different model is used later."""
        embedder_name = get_embedder_name(self.embedder)
        if (
            pinned_name := self.table.lake.pinned(
                f"{self.table.spec.name}_embedder", lambda: embedder_name
            )
        ) != embedder_name:
            raise ValueError(
                f"{self.table.name} holds vectors of {pinned_name}, which do not compare with those of {embedder_name}."
            )

    def search(self, queries: DataFrame, text: str, search: SearchSpec) -> DataFrame:
        """Embed the queries' `text` column with the index's model and return their nearest neighbours."""
        return nearest(self.embedder(queries, text), self.rows(), search)

    def build(self, source: DataFrame, covers: Sequence[Backlog] = ()) -> None:
        """Build the index from all of `source` unless it already exists. Register the table in either case."""
        self.require_own_embedder()
        if not self.table.exists():
            rows_to_embed = source.dropna(subset=self.text).withColumn(
                _SOURCE_VERSION, lit(None).cast("long")
            )
            self.table.publish(self._embed(rows_to_embed, version=0), covers)
        self.table.register()

    def sync(self, changes: DataFrame, covers: Sequence[Backlog] = ()) -> None:
        """Apply the source's upserts and deletes as one new version, embedding only new and changed texts."""
        self.require_own_embedder()
        # Prefilter the index so only vectors that the changes may replace are shuffled.
        existing = candidates(
            self.table.read(), changes.select(self.key).distinct(), [self.key]
        )
        existing = existing.select(
            self.key,
            _TEXT_HASH,
            EMBEDDING_COL,
            EMBEDDED_IN,
            col(_SOURCE_VERSION).alias("_reached"),
        )
        # Partition the ranking by the join key alone so the join can reuse the shuffle.
        latest_changes = top_n_per_key(changes, [self.key], [desc(VERSION)], 1)
        latest_changes = latest_changes.select(
            *self._inputs, IS_DELETE, col(VERSION).alias(_SOURCE_VERSION)
        )
        is_newer = isnull("_reached") | (col(_SOURCE_VERSION) > col("_reached"))
        updates = materialize(
            latest_changes.join(existing, self.key, "left").filter(is_newer)
        )

        is_tombstone = col(IS_DELETE) | isnull(self.text)
        is_text_unchanged = sha2(self.text, 256).eqNullSafe(col(_TEXT_HASH))
        version = self.table.version() + 1
        embedded = self._embed(
            updates.filter(~is_tombstone & ~is_text_unchanged), version
        )
        masked_columns = {
            name: when(~is_tombstone, col(name))
            for name in (*self.columns, EMBEDDING_COL, _TEXT_HASH)
        }
        reused = (
            updates.filter(is_tombstone | is_text_unchanged)
            .withColumns(masked_columns)
            .select(embedded.columns)
        )
        self.table.upsert(reused.unionByName(embedded), version, covers)

    def follow(self, source: KeyedTable) -> None:
        """Sync incrementally from a keyed table, reading only the changes since the last call."""
        backlog = self.table.backlog(source)
        if backlog and self.table.exists():
            self.sync(backlog.new_rows(), covers=[backlog])
        else:
            self.build(backlog.all_rows(), covers=[backlog])

    def _embed(self, df: DataFrame, version: int) -> DataFrame:
        return self.embedder(
            df.select(*self._inputs, _SOURCE_VERSION), self.text
        ).select(
            self.key,
            *self.columns,
            EMBEDDING_COL,
            sha2(self.text, 256).alias(_TEXT_HASH),
            lit(version).cast("long").alias(EMBEDDED_IN),
            _SOURCE_VERSION,
        )


def open_description_index(lake: Lake, name: str, embedder: Embedder) -> VectorIndex:
    """Open an index over a feature table's descriptions, with the result columns used in recommendations."""
    return VectorIndex(lake, name, "id", DESCRIPTION, embedder, HIT_COLUMNS)


def load_index_or_embed(
    features: DataFrame,
    embedder: Embedder,
    lake: Lake | None,
    name: str = FEATURE_INDEX,
) -> DataFrame:
    """Load the named index from the lake. If the default feature index is missing, embed the descriptions on the fly."""
    if (
        lake
        and (
            stored_index := open_description_index(lake, name, embedder)
        ).table.exists()
    ):
        return stored_index.rows()
    if name != FEATURE_INDEX:
        raise LookupError(f"The lake has no index {name}.")
    return embedder(features, DESCRIPTION)
