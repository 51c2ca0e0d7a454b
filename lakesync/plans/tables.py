"""The replicated tables and how to find named tables in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """How one source table is replicated.

    ``columns`` are the lake columns in target order, keys included.  ``seq``
    is the change log's sequence id, ``op`` its operation code and ``landed``
    the time the change file landed (its hour names the lake folder).

    ``target_columns`` and ``target_keys`` name the columns of the target table
    if they differ from the lake's; a transform given to the sync jobs must
    then rename them.  ``mode`` says what an insert does when its key is there
    already: ``replace`` sets the row, ``append`` adds a second one, as a
    warehouse does that runs plain insert statements.
    """

    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    seq: str = "TRANSACT_ID"
    op: str = "Op"
    landed: str | None = "landed_at"
    target_columns: tuple[str, ...] | None = None
    target_keys: tuple[str, ...] | None = None
    mode: str = "replace"

    def __post_init__(self):
        if not self.keys or not self.columns:
            raise ValueError(f"table {self.name}: keys and columns must be given")
        missing = [k for k in self.keys if k not in self.columns]
        if missing:
            raise ValueError(f"table {self.name}: keys {missing} are not among the columns")
        if self.target_columns is None:
            object.__setattr__(self, "target_columns", self.columns)
        if self.target_keys is None:
            object.__setattr__(self, "target_keys", self.keys)
        missing = [k for k in self.target_keys if k not in self.target_columns]
        if missing or not self.target_keys:
            raise ValueError(f"table {self.name}: target keys {missing} are not among the target columns")
        if self.mode not in ("replace", "append"):
            raise ValueError(f"table {self.name}: unknown mode {self.mode!r}; expected 'replace' or 'append'")

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys)

    @property
    def snapshot_table(self) -> str:
        return f"{self.name}_snapshot"

    @property
    def log_table(self) -> str:
        return f"{self.name}_log"


SHOPPER = TableSpec("shopper", ("custid",), ("custid", "custname", "custadd"))
STORE = TableSpec("store", ("STOREID",), ("STOREID", "STORENAME", "STOREADD"))
PRODUCT = TableSpec(
    "product", ("PRODUCTID",), ("PRODUCTID", "PRODUCTNAME", "PRODCAT", "STOREID", "PRODUCTPRICE")
)
PURCHASE = TableSpec("purchase", ("ORDERID",), ("ORDERID", "CUSTID", "PRODUCTID", "PURCHASETIMESTAMP"))

SPECS = {s.name: s for s in (SHOPPER, STORE, PRODUCT, PURCHASE)}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the named Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
