import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.session import build_session

TABLES = ["sensor_readings", "sensor_messages", "user_behavior", "behavior_lines", "text_lines",
          "temperatures"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidepool-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def to_pandas(df) -> pd.DataFrame:
    """Collect with timestamps as epoch microseconds, so far-future times survive."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() in ("timestamp", "timestamp_ntz") else F.col(f.name)
            for f in df.schema.fields]
    return df.select(cols).toPandas()


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    cols = [f'epoch_us("{c}") AS "{c}"' if str(t).startswith("TIMESTAMP") else f'"{c}"'
            for c, t in zip(rel.columns, rel.types)]
    return con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").df()


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol=1e-9):
    want = want.copy()
    want.columns = list(got.columns)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c])]
    keys = [c for c in got.columns if c not in floats]
    g = got.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    w = want.sort_values(keys + floats, na_position="first").reset_index(drop=True)
    for c in got.columns:
        if c in floats:
            ok = np.isclose(g[c].to_numpy(float), pd.to_numeric(w[c]).to_numpy(float),
                            rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            a = g[c].astype(object).where(g[c].notna(), None).tolist()
            b = w[c].astype(object).where(w[c].notna(), None).tolist()
            ok = np.array([x == y for x, y in zip(a, b)])
        assert ok.all(), f"column {c} differs at {np.flatnonzero(~ok)[:5]}"
