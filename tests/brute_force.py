"""Naive pure-Python reference implementations for results that are hard to express in SQL."""

import csv
import datetime
import io
import math
import re
import statistics
import zipfile
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq

from finishline.relational.definitions import ACTION_OPERANDS, Feature
from finishline.schema import (
    ACTION_COLUMN,
    ACTIONS,
    COURSE_TYPES,
    DAY,
    LOG_NUMBERS,
    NUMERIC_FLAGS,
)


def read(input_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def _mode(values: list):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def _step_history(rows: list[dict], cutoff: int) -> dict:
    times = [row["timestamp"] for row in rows]
    users = [row["user_id"] for row in rows]
    return {
        "asof_rows": len(rows),
        "asof_users": len(set(users)),
        "asof_actions": len({row["action"] for row in rows} - {None}),
        "asof_avg_gap": (
            (times[-1] - times[0]) / (len(rows) - 1) if len(rows) > 1 else None
        ),
        "asof_since_first": cutoff - times[0],
        "asof_since_last": cutoff - times[-1],
        "asof_mode_user": _mode(users),
        "asof_last_user": max(zip(times, users))[1],
        "asof_mode_action": _mode([row["action"] for row in rows]),
        "asof_last_action": rows[-1]["action"],
    }


def _interaction_operands(row: dict, prior_rows: list[dict], cutoff: int) -> dict:
    time = row["timestamp"]
    date = datetime.datetime.fromtimestamp(time, datetime.UTC)
    prior_step_rows = [
        prior for prior in prior_rows if prior["step_id"] == row["step_id"]
    ]
    return {
        **row,
        "rows": 1,
        "date": cutoff - time,
        "time_since": cutoff - time,
        "days_since": (cutoff - time) // DAY,
        "day_of_month": date.day,
        "month": date.month,
        "weekday": date.weekday(),
        "is_weekend": date.weekday() >= 5,
        "gap_by_user": time - prior_rows[-1]["timestamp"] if prior_rows else None,
        "gap_by_step": (
            time - prior_step_rows[-1]["timestamp"] if prior_step_rows else None
        ),
    }


def early_operands(input_dir: str, prefix: str) -> dict[int, list[dict]]:
    """Return each user's sorted early-window rows with all operand values. Actions are encoded as ranks."""
    log = []
    for row in read(input_dir, f"{prefix}_events") + read(
        input_dir, f"{prefix}_submissions"
    ):
        action = row.get("action") or row.get("submission_status")
        log.append(
            {**row, "action": ACTIONS.index(action) if action in ACTIONS else None}
        )
    log.sort(
        key=lambda row: (
            row["timestamp"],
            row["action"] is None,
            row["action"],
            row["step_id"],
        )
    )
    course = {}
    for step in read(input_dir, "course_steps"):
        step.update({name: None for name, value in step.items() if value != value})
        course[step["step_id"]] = {
            **step,
            **{flag: step[flag] is not False for flag in NUMERIC_FLAGS},
        }

    operands_by_user = {}
    for user in {row["user_id"] for row in log}:
        user_rows = [row for row in log if row["user_id"] == user]
        cutoff = user_rows[0]["timestamp"] + 2 * DAY
        early_rows, asof_rows = (
            [row for row in rows if row["timestamp"] <= cutoff]
            for rows in (user_rows, log)
        )
        steps = {
            step: course.get(step, {})
            | _step_history(
                [row for row in asof_rows if row["step_id"] == step], cutoff
            )
            for step in {row["step_id"] for row in early_rows}
        }
        operands_by_user[user] = [
            steps[row["step_id"]] | _interaction_operands(row, early_rows[:i], cutoff)
            for i, row in enumerate(early_rows)
        ]
    return operands_by_user


def skewness(values: list) -> float | None:
    """Compute bias-corrected skewness using exact arithmetic."""
    n, counts = len(values), Counter(values)
    if n < 3:
        return None
    mean = sum(Fraction(value) * count for value, count in counts.items()) / n
    m2, m3 = (
        sum((Fraction(value) - mean) ** k * count for value, count in counts.items())
        / n
        for k in (2, 3)
    )
    return (
        float(m3) / float(m2) ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2) if m2 else 0.0
    )


def daily_slope(times: list[int], values: list) -> float | None:
    """Compute the least-squares slope per day using exact arithmetic."""
    n, time_sum = len(times), sum(times)
    if n < 3:
        return None
    weights = Counter()
    for time, value in zip(times, values):
        weights[value] += n * time - time_sum
    denom = n * sum(time * time for time in times) - time_sum**2
    return (
        float(
            sum(Fraction(value) * weight for value, weight in weights.items())
            * DAY
            / denom
        )
        if denom
        else 0.0
    )


def feature_value(feature: Feature, rows: list[dict]):
    """Compute one feature from a user's :func:`early_operands`."""
    if feature.condition:
        kind, filter_value = feature.condition
        column, filter_value = (
            ("action", ACTIONS.index(filter_value))
            if kind == "action"
            else ("step_block_name", filter_value)
        )
        rows = [row for row in rows if row.get(column) == filter_value]
    non_null_rows = [row for row in rows if row.get(feature.operand) is not None]
    values = [row[feature.operand] for row in non_null_rows]
    result = {
        "count": lambda: len(values),
        "avg_time_between": lambda: (
            (max(values) - min(values)) / (len(values) - 1) if len(values) > 1 else None
        ),
        "time_since_first": lambda: max(values, default=None),
        "time_since_last": lambda: min(values, default=None),
        "sum": lambda: math.fsum(values),
        "mean": lambda: statistics.fmean(values) if values else None,
        "min": lambda: min(values, default=None),
        "max": lambda: max(values, default=None),
        "median": lambda: statistics.median(values) if values else None,
        "std": lambda: statistics.stdev(values) if len(values) > 1 else None,
        "skew": lambda: skewness(values),
        "trend": lambda: daily_slope(
            [row["timestamp"] for row in non_null_rows], values
        ),
        "last": lambda: rows[-1].get(feature.operand),
        "num_unique": lambda: len(set(values)),
        "mode": lambda: _mode(values),
        "percent_true": lambda: sum(values) / max(len(rows), 1),
    }[feature.aggregate]()
    is_action = feature.operand in ACTION_OPERANDS and feature.aggregate in (
        "mode",
        "last",
    )
    return ACTIONS[result] if is_action and result is not None else result


def _parse_csv_line(line: str) -> list[str]:
    try:
        return next(csv.reader([line], strict=True)) if line.count('"') % 2 == 0 else []
    except csv.Error:
        return []


def parse_log_rows(text: str) -> list[dict]:
    """Parse a CSV log and return its valid rows."""
    header, *lines = map(
        _parse_csv_line, re.split("\r?\n", text.removeprefix("\N{BYTE ORDER MARK}"))
    )
    log_type = next(
        (
            log_type
            for log_type, column in ACTION_COLUMN.items()
            if {*LOG_NUMBERS, column} <= set(header)
        ),
        None,
    )
    records = [
        dict(zip(header, fields))
        for fields in lines
        if log_type and len(fields) == len(header)
    ]
    return [
        {
            "log": log_type,
            **{name: int(record[name]) for name in LOG_NUMBERS},
            "action": record[ACTION_COLUMN[log_type]] or None,
        }
        for record in records
        if all(re.fullmatch("[0-9]{1,18}", record[name]) for name in LOG_NUMBERS)
    ]


def archive_members(content: bytes | None) -> dict[str, bytes] | None:
    """Return an archive's contents keyed by member name, or None if it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None


def archive_rows(deliveries: list[dict]) -> list[dict]:
    """Parse delivered archives and return their valid rows."""
    return [
        {"delivery_id": delivery["delivery_id"], "member": name, **row}
        for delivery in deliveries
        for name, data in (archive_members(delivery["content"]) or {}).items()
        if name.endswith(".csv") and data.decode(errors="replace").encode() == data
        for row in parse_log_rows(data.decode())
    ]


def _parse_course_value(name: str, text: str):
    dtype = COURSE_TYPES[name]
    if dtype == "string":
        return text or None
    if dtype == "boolean" and name not in NUMERIC_FLAGS:
        return {"True": True, "False": False}.get(text)
    try:
        number = int(text) if dtype.endswith("int") else float(text)
    except ValueError:
        number = math.nan
    if name in NUMERIC_FLAGS:
        return number != 0
    return (
        None
        if math.isnan(number) or (dtype == "int" and abs(number) >= 2**31)
        else number
    )


def parse_course_rows(files: list[dict]) -> list[dict]:
    """Parse course exports and return their valid records."""
    rows = []
    for file in files:
        buffer = io.StringIO(
            file["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = list(csv.reader(buffer)) or [[]]
        names = [name.replace(".", "_").removesuffix("_#") for name in header]
        for record in (
            dict(zip(names, fields)) for fields in records if len(fields) == len(names)
        ):
            values = {
                name: _parse_course_value(name, record.get(name, ""))
                for name in COURSE_TYPES
            }
            rows.append({"file_name": file["file_name"], **values})
    return [row for row in rows if row["step_id"] is not None]
