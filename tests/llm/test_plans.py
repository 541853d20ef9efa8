"""Tests for the corpus operators' physical plans and for correctness after a task retry."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from marginbook.llm import warc
from marginbook.llm.contamination import drop_contaminated
from marginbook.llm.exact_duplicates import drop_exact_duplicates
from marginbook.llm.language import LanguageModel, ConvNet, with_language
from marginbook.llm.linear import LinearModel
from marginbook.llm.mixing import MixConfig, mix_sources
from marginbook.llm.personal_data import with_personal_data
from marginbook.llm.quality import with_quality
from marginbook.llm.toxicity import filter_toxic_docs
from marginbook.llm.warc_format import member
from tests.llm.support import documents, random_text

LINEAR_MODEL = LinearModel.sparse(np.array([1]), np.array([1.0, 0.0]))
LANGUAGE_MODEL = LanguageModel(
    ("aa",), ConvNet.untrained(1, 1, np.random.default_rng(0))
)
ITEM_COLUMNS = ("item_id", "text", "source")
# Each entry is (operator, expected shuffle count, expected Python UDF pass count).
PLANS = {
    "personal_data": (with_personal_data, 0, 1),
    "toxicity": (lambda docs: filter_toxic_docs(docs, LINEAR_MODEL), 0, 1),
    "quality": (lambda docs: with_quality(docs, LINEAR_MODEL), 0, 1),
    "language": (lambda docs: with_language(docs, LANGUAGE_MODEL), 0, 1),
    "contamination": (
        lambda docs: drop_contaminated(docs, docs.toDF(*ITEM_COLUMNS)),
        0,
        1,
    ),
    "mixing": (lambda docs: mix_sources(docs, MixConfig([1])), 0, 0),
    "exact_duplicates": (drop_exact_duplicates, 2, 1),
}


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_expected_shuffles_and_python_passes(spark, capsys, name):
    operator, expected_shuffles, expected_python_passes = PLANS[name]
    operator(documents(spark, [(1, "some text", "web")], "source")).explain("formatted")
    node_counts = Counter(
        re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    )
    assert node_counts["Exchange"] == expected_shuffles
    assert (
        node_counts["ArrowEvalPython"] + node_counts["MapInArrow"]
        == expected_python_passes
    )


def test_task_retry_writes_each_record_exactly_once(spark, tmp_path, monkeypatch):
    def fail_first_attempt(fields, block, level):
        if fields["WARC-Page-ID"] == 150 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return member(fields, block, level)

    monkeypatch.setattr(warc, "member", fail_first_attempt)
    rng = random.Random(0)
    pages = documents(spark, [(i, random_text(rng, 600)) for i in range(200)], "url")
    warc.write_archives(pages.toDF("page_id", "html", "url"), str(tmp_path))
    page_id = F.col("warc_fields")[warc.PAGE_ID.lower()].cast("int")
    archived_rows = warc.read_archives(spark, str(tmp_path)).select(page_id).collect()
    assert sorted(page for (page,) in archived_rows) == list(range(200))
