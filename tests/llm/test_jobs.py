"""The jobs over whole tables return the columns that they promise."""

import os
import re

import pyarrow.parquet as pq
import pytest

from damdamin.llm import jobs
from damdamin.llm.personal_data import rule_spans


def test_personal_data_is_counted_by_kind(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = dict(zip(*pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pydict().values()))
    rows = jobs.find_personal_data(spark, tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        kinds = [kind for kind, _, _ in rule_spans(texts[r["doc_id"]] or "")]
        assert [r[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [
            kinds.count(k) for k in ("email", "ip", "card", "phone")]
        assert re.fullmatch("[0-9a-f]{64}", r["base_sha256"])


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    """Tables with the usual columns and no rows."""
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings"):
        table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.predict_languages, jobs.remove_boilerplate_lines, jobs.group_near_duplicates, jobs.count_tokens,
    jobs.index_token_files, jobs.pack_sequences, jobs.mix_sources, jobs.shard_documents, jobs.search_vectors,
    jobs.mine_collocations, jobs.find_personal_data], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty_tables, job):
    found = job(spark, empty_tables)
    assert found.columns and found.collect() == []
