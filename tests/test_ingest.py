"""Request grid, URLs and the executor-side fetcher with an injected transport."""

import os
import time
import uuid

import pytest
from statstar.ingest.fetch import landed_path, record_count

SPEC_SCHEMA = ("dataset string, base_url string, version string, category string, "
               "subcategory string, language string, paged boolean, page_size int, "
               "variable_id bigint, sections array<int>, "
               "periods array<struct<section_id:int, period_ids:array<int>>>, years array<int>")


def spec(dataset, sections=None, years=None, periods=None, paged=True, page_size=5000,
         variable_id=1010, category="variable", subcategory="variable-data-section"):
    return (dataset, "https://api.example.test", "1.1.0", category, subcategory, "pl", paged,
            page_size if paged else None, variable_id, sections, periods, years)


def body_of(n_records):
    return "h1,h2\n" + "".join(f"{i},x\n" for i in range(n_records))


class Scripted:
    """Transport answering from a script: url -> list of (status, body) per attempt."""

    def __init__(self, script):
        self.script = script

    def __call__(self):
        script = self.script

        def get(url, headers, request, page_no, attempt):
            answers = script.get(url, [(404, "missing")])
            return answers[min(attempt, len(answers)) - 1]
        return get


def page_url(section, page, size=100):
    return (f"https://api.example.test/1.1.0/variable/variable-data-section?&id-zmienna=1010"
            f"&id-przekroj={section}&id-rok=2020&ile-na-stronie={size}&numer-strony={page}&lang=pl")


class Stopping(Scripted):
    """Counts requests in a folder and fails the whole job at one address, like a stopped run."""

    def __init__(self, script, folder, stop_at=None):
        super().__init__(script)
        self.folder, self.stop_at = folder, stop_at

    def __call__(self):
        answer, folder, stop_at = super().__call__(), self.folder, self.stop_at

        def get(url, headers, request, page_no, attempt):
            if url == stop_at:
                raise SystemExit("stopped")
            os.makedirs(folder, exist_ok=True)
            open(os.path.join(folder, f"{request['section_id']}-{page_no}-{attempt}-{uuid.uuid4().hex}"), "w").close()
            return answer(url, headers, request, page_no, attempt)
        return get


def test_interrupted_write_leaves_no_page(scratch_dir):
    from pyarrow import fs
    from statstar.ingest.fetch import _write_whole

    class Full(fs.LocalFileSystem):
        def move(self, source, target):
            raise OSError("stopped before the file was complete")

    with pytest.raises(OSError):
        _write_whole(Full(), f"{scratch_dir}/run/page.csv", b"h\n1\n")
    assert [n for n in os.listdir(f"{scratch_dir}/run") if not n.startswith("_")] == []


def test_record_count_and_path():
    assert record_count("h\n1\n2\n") == 2 and record_count("h") == 0
    assert landed_path("v", "R", None, None, None, None) == "v/run_time=R/v____1.csv"


def test_tasks_share_the_request_budget(monkeypatch):
    """Every task sends its first requests at once on a made-up clock; no two may coincide."""
    from statstar.ingest import fetch
    clock = {"now": 0.0}
    monkeypatch.setattr(fetch.time, "time", lambda: clock["now"])
    monkeypatch.setattr(fetch.time, "sleep", lambda s: clock.update(now=clock["now"] + s))
    sent = []
    for task in range(24):  # more tasks than requests a second
        clock["now"] = 1000.3
        pacer = fetch._Pacer(2.0, 24, task)
        for _ in range(3):
            pacer.wait()
            sent.append(clock["now"])
    sent.sort()
    assert min(b - a for a, b in zip(sent, sent[1:])) > 0.499


def test_landing_roots_follow_spark(spark, scratch_dir):
    from statstar.ingest.fetch import _open_root, qualified_root
    assert qualified_root(spark, scratch_dir).startswith("file:/")
    for root in (qualified_root(spark, scratch_dir), f"file:{scratch_dir}", f"file://{scratch_dir}"):
        assert _open_root(root)[1] == scratch_dir
