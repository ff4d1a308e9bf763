"""Customer accounts against a direct union of rows that share a phone or an email."""

from __future__ import annotations

import re

import pytest

from leadwright import functions as X
from leadwright.plans import followup
from leadwright.plans.run import ImportRun
from leadwright.sources.tables import Tables
from support import data_dir


def direct(rows):
    """rows: (file, row, owner, phone, email) of matched rows."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for file, row, _, phone, email in rows:
        if re.search("[0-9]", phone):
            root[find(("phone", phone))] = find((file, row))
        if re.search(r"[^\W_]", email):
            root[find(("email", email.lower()))] = find((file, row))
    accounts = {}
    for file, row, owner, *_ in rows:
        accounts.setdefault(find((file, row)), []).append((file, row, owner))
    return sorted(
        (file, row, *min(a)[:2], len(a), len({o for *_, o in a})) for a in accounts.values() for file, row, _ in a
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounts_equal_a_direct_union(spark, folder):
    run = ImportRun(Tables(spark, data_dir(folder)), carry=("mobile", "email"))
    rows = run.matched.select("source_file", "row_id", "owner", X.clean_phone("mobile"), X.valid_email("email")).collect()
    got = followup.applicant_accounts(spark, data_dir(folder)).collect()
    assert sorted(map(tuple, got)) == direct([(a, b, c, d or "", e or "") for a, b, c, d, e in rows])
