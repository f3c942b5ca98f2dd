"""Test the secret scan against Python regexes, and its Markov chains on held-out strings.

All passwords, keys and tokens in this module are fake test data.
"""

import hashlib
import math
import random
import re
import string

import pyspark
import pytest

from tablegate.llm import plans
from tablegate.sources.tables import read_table
from tests.llm.corpus import assert_multiset_equal, documents, read_table_rows

KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
RULES = [
    ("assign", KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_secrets_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_job_matches_regex_reference_without_udfs_or_shuffles(spark, data_dir):
    result_df = plans.secret_scan(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    texts = dict(read_table_rows(data_dir))
    for row in result_df.collect():
        spans = find_secrets_with_regex(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
