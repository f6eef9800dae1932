"""Unique 64-bit IDs for addresses, which make the repeated shuffles in graph algorithms several times smaller."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.scaling.joins import skew_join
from ledgerloom.sources.scratch import materialize


class Numbering:
    """Assigns numeric IDs to distinct addresses, with a separate ID for each group defined by ``within``.

    An address's ID is its hash, so IDs can be added to large tables without a join. With billions of addresses, a few
    hashes will collide. Colliding addresses are detected once and get negative IDs from a small lookup table. Hashes
    are non-negative, so the two ranges never overlap.
    """

    def __init__(
        self, addresses: DataFrame, within: Sequence[str] = (), hash_bits: int = 63
    ):
        self._within = list(within)
        self._hash_bits = hash_bits
        self._exceptions: DataFrame | None = None

        addresses = materialize(addresses)
        hashed = addresses.select(
            "address", *within, self._hash("address").alias("hash")
        )
        duplicate_hashes = materialize(
            hashed.groupBy("hash").count().filter("count > 1")
        )
        if not duplicate_hashes.isEmpty():
            colliding = materialize(
                skew_join(hashed, duplicate_hashes, ["hash"], "left_semi").drop("hash")
            )
            self._exceptions = materialize(
                colliding.withColumn("exception", -1 - F.monotonically_increasing_id())
            )

        self.nodes = self.with_number(addresses, "address", "node")

    def with_number(self, df: DataFrame, address_col: str, id_col: str) -> DataFrame:
        """Add ``id_col`` containing the ID of the address in ``address_col``."""
        if self._exceptions is None:
            return df.withColumn(id_col, self._hash(address_col))
        collision_ids = self._exceptions.withColumnRenamed("address", address_col)
        joined = skew_join(df, collision_ids, [address_col, *self._within], "left")
        return joined.withColumn(
            id_col, F.coalesce("exception", self._hash(address_col))
        ).drop("exception")

    def edges(self, links: DataFrame) -> DataFrame:
        """Add the IDs of ``from_addr`` and ``to_addr`` as ``src`` and ``dst``."""
        return self.with_number(
            self.with_number(links, "from_addr", "src"), "to_addr", "dst"
        )

    @classmethod
    def of_links(cls, links: DataFrame, within: Sequence[str] = ()) -> "Numbering":
        """Assign IDs to all addresses that appear in ``from_addr`` or ``to_addr``."""
        return cls(
            links.selectExpr(
                "explode(array(from_addr, to_addr)) AS address", *within
            ).distinct(),
            within,
        )

    def _hash(self, address_col: str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(address_col, *self._within), 64 - self._hash_bits
        )
