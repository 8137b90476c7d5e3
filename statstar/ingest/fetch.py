"""Fetching pages inside Spark tasks and landing each successful body as a file.

A *transport* is a function ``(url, headers, request, page_no, attempt) -> (status, body)``
created on the executor by a factory, so it never has to be pickled with open
connections.  ``http_transport`` is the real one; tests inject their own.  The API
token comes from a provider called on the executor and is only ever put in the
request header - never in a column, the log or a plan.

Retries: a status in ``retry_statuses`` (429 by default) is asked again, up to
``max_attempts`` attempts, after ``retry_wait_seconds``; any other non-200 status
ends the slice.  Pages of one slice are requested in order, in one task, because
their number is not known in advance.

Every single request is logged.  A task writes its log entries as soon as a page is
done, and a page file appears under its name only when it is whole, so a run that is
stopped leaves exactly what it achieved and can be resumed from there.
"""

import json
import math
import re
import sys
import time
import uuid
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.ingest.grid import PAGE_PARAMETER

PAGE_KEY = ["dataset", "section_id", "year", "period_id", "page_no"]

#: One row for every request sent, retries included.
FETCH_LOG_SCHEMA = (
    "dataset string, section_id int, year int, period_id int, page_no int, attempt int, "
    "status int, landed boolean, records bigint, body_bytes bigint, path string, error string, "
    "task_id int, sent_at timestamp, received_at timestamp, resumed boolean"
)

_REQUEST_COLUMNS = ("dataset", "section_id", "year", "period_id", "paged", "page_size",
                    "url_prefix", "url_suffix")


def _text(v) -> str:
    if v is None or (isinstance(v, float) and v != v):
        return ""
    return str(int(v)) if isinstance(v, float) else str(v)


def landed_path(dataset, run_time, section_id, period_id, year, page_no) -> str:
    """Relative path of a landed page; every coordinate is in the name, NULLs empty."""
    n = 1 if page_no is None else int(page_no) + 1
    name = f"{dataset}_{_text(section_id)}_{_text(period_id)}_{_text(year)}_{n}.csv"
    return f"{dataset}/run_time={run_time}/{name}"


def record_count(body: str) -> int:
    """CSV records after the header line; one final line break adds no record."""
    if body.endswith("\r\n"):
        body = body[:-2]
    elif body.endswith("\n"):
        body = body[:-1]
    return body.count("\n")


class _Pacer:
    """Gives each task send times of its own, so that all tasks together keep the budget.

    Task i of n may send at i / rate, i / rate + n / rate, and so on, by the common clock.
    No two tasks share a time, however many there are and whenever they start.
    """

    def __init__(self, per_second, tasks: int, task: int):
        self.period = tasks / per_second if per_second else 0.0
        self.phase = task / per_second if per_second else 0.0
        self.turn = None

    def wait(self):
        if not self.period:
            return
        turn = math.ceil((time.time() - self.phase) / self.period)
        self.turn = turn if self.turn is None else max(turn, self.turn + 1)
        send_at = self.phase + self.turn * self.period
        while (left := send_at - time.time()) > 0:
            time.sleep(left)


def http_transport(timeout: float = 60.0):
    """Factory of a urllib-based transport (standard library only)."""
    def factory():
        import urllib.error
        import urllib.request

        def get(url, headers, request, page_no, attempt):
            req = urllib.request.Request(url, headers=headers)
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as e:
                return e.code, e.read().decode("utf-8", "replace")
        return get
    return factory


def qualified_root(spark, landing_root: str) -> str:
    """The root with its scheme; one without is on the file system where Spark looks for it."""
    if re.match("[A-Za-z][A-Za-z0-9+.-]*:", landing_root):
        return landing_root
    path = spark._jvm.org.apache.hadoop.fs.Path(landing_root)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def _open_root(landing_root: str):
    from pyarrow import fs
    filesystem, root = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", landing_root)) if re.match(
        "[A-Za-z][A-Za-z0-9+.-]*:", landing_root) else (fs.LocalFileSystem(), landing_root)
    return filesystem, root.rstrip("/")


def _write_whole(filesystem, target: str, data: bytes) -> None:
    """Write a file so that it appears under its name only once it is complete."""
    folder, name = target.rsplit("/", 1)
    filesystem.create_dir(folder, recursive=True)
    part = f"{folder}/_{name}.{uuid.uuid4().hex[:8]}"  # readers skip names with a leading underscore
    with filesystem.open_output_stream(part) as f:
        f.write(data)
    filesystem.move(part, target)


def _pages_before(request) -> dict:
    """Page number -> (last attempt, records if landed) of an earlier part of the run."""
    before = request.get("before")
    if before is None or isinstance(before, float):
        return {}
    return {p["page_no"]: (p["attempts"], p["records"] if p["landed"] else None) for p in before}


class Client:
    """Asks the API on behalf of one of ``tasks`` tasks: within the shared budget, with retries, every request logged."""

    def __init__(self, transport_factory, task: int, tasks: int, *, requests_per_second: float | None = None,
                 max_attempts: int = 3, retry_statuses=(429,), retry_wait_seconds: float = 60.0, token_provider=None,
                 run_time: str = "", log_uri: str | None = None, resumed: bool = False):
        self.transport, self.task, self.pacer = transport_factory(), task, _Pacer(requests_per_second, tasks, task)
        self.max_attempts, self.retry_statuses, self.retry_wait = max_attempts, retry_statuses, retry_wait_seconds
        self.run_time, self.log_uri, self.resumed = run_time, log_uri, resumed
        self.headers = {"Accept": "text/csv"}
        if token_provider is not None:
            self.headers["Authorization"] = f"Bearer {token_provider()}"

    def ask(self, req: dict, page: int | None, attempt: int, land=None) -> tuple[list[dict], str | None]:
        """Request a page until it is answered for good; return the log entries and, if it came, the body.

        ``land(path, data)`` stores a body before the entries are logged.
        """
        url = req["url_prefix"] + ("" if page is None else f"&{PAGE_PARAMETER}={page}") + req["url_suffix"]
        entries, body = [], None
        for own in range(1, self.max_attempts + 1):
            self.pacer.wait()
            sent = datetime.now(timezone.utc)
            try:
                status, body = self.transport(url, self.headers, req, page, attempt + own)
                error = None if status == 200 else body or ""
            except Exception as exc:  # network failure: logged, slice ends
                status, body, error = None, None, f"{type(exc).__name__}: {exc}"
            entries.append({
                "dataset": req["dataset"], "section_id": req["section_id"], "year": req["year"],
                "period_id": req["period_id"], "page_no": page, "attempt": attempt + own, "status": status,
                "landed": status == 200, "records": None, "body_bytes": None, "path": None, "error": error,
                "task_id": self.task, "sent_at": sent, "received_at": None if status is None else datetime.now(timezone.utc),
                "resumed": self.resumed})
            if status not in self.retry_statuses or own == self.max_attempts:
                break
            if self.retry_wait:
                time.sleep(self.retry_wait)
        path = landed_path(req["dataset"], self.run_time, req["section_id"], req["period_id"], req["year"], page)
        if status == 200:
            data = body.encode("utf-8")
            if land:
                land(path, data)
            entries[-1].update(records=record_count(body), body_bytes=len(data), path=path if land else None)
        if self.log_uri:
            filesystem, folder = _open_root(self.log_uri)
            name = path.rsplit("/", 1)[-1].removesuffix(".csv")
            _write_whole(filesystem, f"{folder}/{name}-{attempt + 1}.json", _json_lines(entries))
        return entries, body if status == 200 else None

    def pages(self, req: dict, land=None):
        """Walk the pages of a slice in order; yield (log entries, body) of each page asked."""
        paged, size, before = bool(req["paged"]), req["page_size"], _pages_before(req)
        page = 0 if paged else None
        while True:
            attempts, records = before.get(page, (0, None))
            if records is None:
                entries, body = self.ask(req, page, attempts, land)
                yield entries, body
                records = entries[-1]["records"]
            if not paged or records is None or records != size:
                return
            page += 1


def fetch_and_land(requests: DataFrame, transport_factory, landing_root: str, run_time: str,
                   *, requests_per_second: float | None = None, tasks: int | None = None,
                   max_attempts: int = 3, retry_statuses=(429,), retry_wait_seconds: float = 60.0,
                   token_provider=None, log_path: str | None = None) -> DataFrame:
    """Fetch every page of every request row and land each 200 body; return the log of requests.

    ``requests`` has the columns of ``request_urls`` (and any context columns, which are
    handed to the transport).  Paged slices ask pages 0, 1, ... while each 200 body holds
    exactly page_size records.  The request budget ``requests_per_second`` is shared by
    ``tasks`` concurrent tasks, so adding tasks never raises the rate.

    In a resumed run ``requests`` also has ``before`` (see ``resume.with_landed_pages``): pages
    landed earlier are walked past without a request, and attempts are numbered on.

    With ``log_path`` every page's log entries are written there at once, under a name that a
    repeated task or run writes again, so that a stop loses none and a repetition doubles none.
    The result is lazy and fetching is a side effect: run it once and read the stored log.
    """
    from statstar.session import ship_by_value
    ship_by_value(sys.modules[__name__], sys.modules.get(getattr(transport_factory, "__module__", ""))
                  or sys.modules[__name__])
    tasks = tasks or _default_tasks(requests.sparkSession)
    root_uri = qualified_root(requests.sparkSession, landing_root)
    log_uri = qualified_root(requests.sparkSession, run_log_path(log_path, run_time)) if log_path else None
    resumed = "before" in requests.columns

    def run(batches):
        from pyspark import TaskContext
        client = Client(transport_factory, TaskContext.get().partitionId(), tasks, requests_per_second=requests_per_second,
                        max_attempts=max_attempts, retry_statuses=retry_statuses, retry_wait_seconds=retry_wait_seconds,
                        token_provider=token_provider, run_time=run_time, log_uri=log_uri, resumed=resumed)
        filesystem, root = _open_root(root_uri)

        def land(path, data):
            _write_whole(filesystem, f"{root}/{path}", data)

        for pdf in batches:
            yield _frame([e for req in pdf.to_dict("records") for entries, _ in client.pages(req, land) for e in entries])

    return requests.repartition(tasks).mapInPandas(run, FETCH_LOG_SCHEMA)


def _default_tasks(spark) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a SparkContext (Spark Connect)
        return int(spark.conf.get("spark.default.parallelism", "8"))


def _frame(rows):
    cols = [c.split(" ")[0] for c in FETCH_LOG_SCHEMA.split(", ")]
    df = pd.DataFrame(rows, columns=cols)
    for c in ("section_id", "year", "period_id", "page_no", "attempt", "status", "task_id"):
        df[c] = df[c].astype("Int32")
    for c in ("records", "body_bytes"):
        df[c] = df[c].astype("Int64")
    for c in ("landed", "resumed"):
        df[c] = df[c].astype("boolean")
    for c in ("sent_at", "received_at"):
        df[c] = pd.to_datetime(df[c], utc=True)
    return df


def _json_lines(entries) -> bytes:
    def plain(v):
        if isinstance(v, datetime):
            return v.isoformat()
        if isinstance(v, float):  # pandas holds whole numbers beside NULLs as floats
            return None if v != v else int(v)
        return v.item() if hasattr(v, "item") else v
    return "".join(json.dumps({k: plain(v) for k, v in e.items()}) + "\n" for e in entries).encode("utf-8")


def run_log_path(log_path: str, run_time: str) -> str:
    return f"{log_path.rstrip('/')}/run_time={run_time}"


def read_fetch_log(spark, log_path: str, run_time: str) -> DataFrame:
    """Every request that a run has logged so far; empty before the first one."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(FETCH_LOG_SCHEMA).json(run_log_path(log_path, run_time))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FETCH_LOG_SCHEMA)


def page_outcomes(log: DataFrame) -> DataFrame:
    """One row per page requested: attempts made and what the last one brought."""
    last = F.max(F.struct("attempt", "status", "landed", "records", "body_bytes", "path", "error")).alias("last")
    return log.groupBy(*PAGE_KEY).agg(last).select(
        *PAGE_KEY, F.col("last.attempt").alias("attempts"),
        *[f"last.{c}" for c in ("status", "landed", "records", "body_bytes", "path", "error")])
