"""Landed CSV bodies read the slow way, for comparing jobs with a plain replay."""

import csv


def records(body):
    """(header, records): records as dicts by header name, an empty unquoted field as None."""
    body = body.removeprefix("\ufeff")
    body = body[:-2] if body.endswith("\r\n") else body.removesuffix("\n")
    lines = body.replace("\r\n", "\n").split("\n")
    header = next(csv.reader([lines[0]]))
    return header, [dict(zip(header, next(csv.reader([line], quoting=csv.QUOTE_NOTNULL), []))) for line in lines[1:]]


def newest(replies, key):
    """The newest successful reply for each key."""
    out = {}
    for r in sorted((r for r in replies if r["status"] == 200), key=lambda r: (r["received_at"], r["reply_id"])):
        out[tuple(r[k] for k in key)] = r
    return out
