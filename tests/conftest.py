import math
import os
import sys
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from lotwise.session import build_session

    return build_session("local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def root():
    return data_root()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df_rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df_rows)


def duck(data_dir: str, sql: str, tables=None):
    import duckdb

    con = duckdb.connect()
    names = tables or [
        "power_draws", "mega_draws", "power_prizes", "mega_prizes", "max3d_prizes",
        "max3dplus_prizes", "max3dpro_prizes", "listing_pages", "detail_pages",
    ]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols
