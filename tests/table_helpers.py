import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


TABLES = ("applicants", "scraped_records", "listing_pages", "detail_pages", "record_files",
          "model_replies", "canon_programs", "canon_universities")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def norm(rows):
    def key(v):
        return (v is None, str(type(v)), v if v is not None else 0)
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(key(v) for v in r))
