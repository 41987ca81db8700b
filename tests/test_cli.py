"""The command line lists every job with a purpose."""

from __future__ import annotations

from tubelake.__main__ import available, summary


def test_every_job_has_a_purpose():
    found = available()
    assert found
    assert [n for n, f in found.items() if not summary(n, f)] == []
