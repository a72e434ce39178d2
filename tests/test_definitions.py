"""Check that each job with a SQL definition returns the same result as that definition."""

import pytest

from deedbook.definitions import get_definition
from deedbook.jobs import JOBS
from tests import awkward
from tests.support import collect_tuples, write_tables


@pytest.fixture(scope="module")
def repeated_keys_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("repeated"), awkward.tables(seed=2, repeat_keys=True)
    )


def test_duplicate_natural_keys_do_not_duplicate_loaded_rows(
    spark, repeated_keys_folder
):
    ids = collect_tuples(
        JOBS["merge_expenses"](spark, repeated_keys_folder), "expense_id"
    )
    assert len(ids) == len(set(ids)) > 0
