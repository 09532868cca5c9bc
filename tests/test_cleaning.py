import datetime as dt

import pytest
from table_helpers import duck, norm, rows_of, sf_dir
from gradsift.plans import cleaning_jobs as J

SQL_CASES = [
    ("normalize_whitespace", J.NORMALIZE_WHITESPACE_SQL),
    ("resolve_missing", J.RESOLVE_MISSING_SQL),
    ("recode_origin", J.RECODE_ORIGIN_SQL),
    ("recode_degree", J.RECODE_DEGREE_SQL),
    ("strip_charset", J.STRIP_CHARSET_SQL),
    ("compose_entity_text", J.COMPOSE_ENTITY_TEXT_SQL),
    ("flag_institutions", J.FLAG_INSTITUTIONS_SQL),
    ("dictionary_lookup", J.DICTIONARY_LOOKUP_SQL),
    ("dictionary_names", J.DICTIONARY_NAMES_SQL),
]

DATA = ["0.01", "odd"]


def _dir(data):
    return sf_dir(data) if data != "odd" else sf_dir("0.01").replace("sf0.01", "odd")


@pytest.mark.parametrize("data", DATA)
@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_matches_sql(spark, name, sql, data):
    d = _dir(data)
    got = norm(rows_of(getattr(J, name)(spark, d)))
    want = norm(duck(d).execute(sql).fetchall())
    assert got == want


def test_names_worked_out_by_hand(spark):
    """Raw university, its rewritten name, and whether it looks like an institution."""
    from pyspark.sql import functions as F
    from gradsift.operators.names import looks_like_institution, rewrite_program, rewrite_university
    universities = [
        ("", "Unknown", False), (" \t\u00a0", "Unknown", False), ("McG", "Mcgill University", True),
        ("mcg.", "Mcgill University", True), (" UBC ", "University of British Columbia", True),
        ("u.b.c.", "University of British Columbia", True), ("UofT", "University of Toronto", True),
        ("UofT campus", "Uoft Campus", False), ("McGiill University", "Mcgill University", True),
        ("northgate institute OF technology", "Northgate Institute of Technology", True),
        ("O'Hara art-school", "O'Hara Art-School", True), ("Offenburg", "Offenburg", False),
        ("Politecnico di Milano", "Politecnico Di Milano", False), ("école\npolytechnic", "École\nPolytechnic", True)]
    df = spark.createDataFrame(universities, "raw string, name string, institution boolean")
    for raw, name, institution, got, looks in df.select(
            "*", rewrite_university(F.col("raw")), looks_like_institution(F.col("raw"))).collect():
        assert (got, looks) == (name, institution), raw
    programs = [("", ""), ("  ", ""), ("Mathematic", "Mathematics"), ("mathematic", "Mathematic"),
                ("Info Studies", "Information Studies"), ("history of art", "History Of Art")]
    df = spark.createDataFrame(programs, "raw string, name string")
    assert df.where(rewrite_program(F.col("raw")) != F.col("name")).isEmpty()


def test_split_entity(spark):
    from pyspark.sql import functions as F
    from gradsift.operators.names import split_entity
    want = {
        "": ("", "Unknown"),
        "  ,  ": ("", "Unknown"),
        "Physics at MIT": ("Physics", "Mit"),
        "Physics @ ubc": ("Physics", "University of British Columbia"),
        "mcgill": ("", "Mcgill University"),
        "Data Science": ("Data Science", "Unknown"),
        "institute of art": ("", "Institute of Art"),
        "Physics, University of California, Berkeley": ("Physics, University Of California", "Berkeley"),
        "History AT university Of X": ("History", "University of X"),
        "Math ,\tU.B.C.": ("Math", "University of British Columbia"),
    }
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r[0]: (r[1], r[2]) for r in df.select("t", *split_entity(F.col("t"))).collect()} == want


def test_strip_charset_keeps_what_windows_1252_encodes(spark):
    """Every character of Unicode, one text for each block of 4096, and texts with nothing to delete."""
    from gradsift.operators.cleaning import strip_charset
    blocks = ["".join(chr(c) for c in range(start, start + 0x1000) if not 0xD800 <= c < 0xE000)
              for start in range(0, 0x110000, 0x1000)]
    texts = [*blocks, None, "", " plain\ttext\n", "caf\u00e9 \u20ac5", "\U0001f600"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = dict(rows_of(strip_charset(df, ["text"])))
    assert got == {i: t and t.encode("cp1252", "ignore").decode("cp1252") for i, t in enumerate(texts)}
