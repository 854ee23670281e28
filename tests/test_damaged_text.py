"""Fuzz tests that check the readers against the reference SQL validation rules on thousands of randomly corrupted inputs."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from diurnal.queries import jobs, jobs_sql, steps, steps_sql
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import make_line, make_profile_text, write_empty_tables

MUTATION_TOKENS = [
    "",
    "",
    "0",
    "1",
    "9",
    " ",
    "_",
    "|",
    "-",
    "+",
    ".",
    ",",
    "\t",
    "null",
    "null|",
    "S",
    "é",
    "\x85",
    "\x0b",
]


def generate_corrupted_texts(text: str, count: int) -> list[str]:
    """Return `count` variants of `text`, each with one to three random substitutions, deletions or insertions."""
    rng, variants = random.Random(text), []
    for _ in range(count):
        variant = text
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(variant))
            variant = (
                variant[:offset]
                + rng.choice(MUTATION_TOKENS)
                + variant[offset + rng.choice((0, 1, 1, 5)) :]
            )
        variants.append(variant)
    return variants


def generate_corrupted_records(
    key: str, key_template: str, *texts: str
) -> dict[str, str]:
    corrupted_texts = [
        variant for text in texts for variant in generate_corrupted_texts(text, 1500)
    ]
    # The first tab delimits the key in the file format, so keys cannot contain tabs.
    corrupted_key_records = {
        variant: texts[0]
        for variant in generate_corrupted_texts(key, 1000)
        if "\t" not in variant
    }
    return corrupted_key_records | {
        key_template.format(i): text for i, text in enumerate(corrupted_texts, start=1)
    }


@pytest.fixture(scope="module")
def damaged_dir(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("damaged")
    write_empty_tables(data_root / "sf0.001", data_dir)
    lines = generate_corrupted_texts(make_line("7", "20160229_17") + " 0", 6000)
    columns_by_table = {"obs_lines": (range(len(lines)), ["file"] * len(lines), lines)}
    for name, records in {
        "section_records": generate_corrupted_records(
            "a_11_S1", "s{}_1_S1", "1.5|-20|99999999"
        ),
        "profile_records": generate_corrupted_records(
            "11_a", "1_s{}", make_profile_text(1.5, -2), "null|1|2|99999999|null|null"
        ),
        "centroid_files": generate_corrupted_records(
            "11_214748364", "2_{}", make_profile_text(1.5, -2)
        ),
    }.items():
        columns_by_table[name] = (list(records), list(records.values()))
    for name, columns in columns_by_table.items():
        path = data_dir / f"{name}.parquet"
        pq.write_table(pa.table(list(columns), schema=pq.read_schema(path)), path)
    return str(data_dir)


REFERENCE_SQL = {
    steps.parse_observations: steps_sql.PARSED_LINES,
    jobs.section_means_job: jobs_sql.STORED_SECTION_MEANS,
    jobs.monthly_profiles_job: jobs_sql.STORED_PROFILES,
    jobs.import_profile_records: jobs_sql.IMPORTED_PROFILES,
    jobs.import_centroid_files: jobs_sql.IMPORTED_CENTROIDS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_corrupted_input(run_query, damaged_dir, query):
    assert_same_table(
        run_query(query, damaged_dir), run_sql(damaged_dir, REFERENCE_SQL[query])
    )
