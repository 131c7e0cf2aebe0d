"""Input that is made up for the tests, including deliberately broken CSV text and damaged archives."""

import csv
import datetime
import io
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from finishline import schema
from finishline.schema import (
    DAY,
    EVENT,
    EVENT_ACTIONS,
    HOUR,
    SUBMISSION,
    SUBMISSION_STATUSES,
)
from finishline.session import create_small_dataframe

NAN = float("nan")
# 2017-07-14 02:40:00 UTC, a Friday.
START_TIMESTAMP = 1_500_000_000
INTERACTION_SCHEMA = (
    "log string, user_id bigint, step_id bigint, timestamp bigint, action string"
)

# Three learners: (user, step, seconds after START_TIMESTAMP, action).
THREE_LEARNER_INTERACTIONS = [
    (1, 10, 0, "discovered"),
    (1, 10, 0, "viewed"),
    (1, 10, 60, "started_attempt"),
    (1, 10, 90, "wrong"),
    (1, 10, 120, "passed"),
    (1, 10, 120, "correct"),
    (1, 10, 150, "correct"),
    (1, 10, 180, "correct"),
    (1, 11, DAY, "discovered"),
    (1, 11, 2 * DAY, "viewed"),
    (1, 11, 2 * DAY + 1, "passed"),
    (1, 11, 2 * DAY + 1, "correct"),
    (2, 10, 1_000, "discovered"),
    (2, 10, 1_000, "viewed"),
    (2, 10, 1_000, "viewed"),
    (3, 10, 200_000, "discovered"),
    (3, 12, 200_100, "discovered"),
    (3, 10, 500_000, "passed"),
    (3, 10, 500_000, "correct"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "NA",
    'say "hi", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
]
EDGE_CASE_STRINGS += ["cr\r\nlf", "#1", "зачёт 🎓"]

LOG_HEADER = "step_id,user_id,timestamp,action"
LOG_TEXTS = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    LOG_HEADER,
    f"\n{LOG_HEADER}\n1,2,3,viewed\n",
    "step_id,learner,timestamp,action\n1,2,3,viewed\n\n4,5,6,passed",
    '"step_id,user_id,timestamp,action\n1,2,3,viewed\n',
    f"{LOG_HEADER}\n1,2,3,viewed\n1,2,3,viewed\n\n{LOG_HEADER}\n1,2,3\n1,2,3,viewed,0\n \n1,2,4,\n1,2,5, passed \n1,2,6,vie",
    f'{LOG_HEADER}\n1,2,3,"open\n1,2,4,viewed\n1,2,5,"a, ""b"""\n1,2,6,""\n1,2,7,"x"y\n1,2,8,in"side\n1,2,9,\\"a\\"\n',
    f"{LOG_HEADER}\n-1,2,3,a\n+1,2,3,a\n 1,2,3,a\n1.0,2,3,a\n١,2,3,a\n,2,3,a\n007,2,{'9' * 18},a\n1,{'1' * 19},3,a\n",
    '\N{BYTE ORDER MARK}"no","submission_status","timestamp","user_id","step_id"\r\n'
    '"1","wrong","30","8589934592","4"\r\n'
    '\r\n"2","correct","31","8589934592","4"\r\n"3","correct","32","85',
    "submission_status,action,user_id,step_id,timestamp\ncorrect,viewed,5,6,1700000000\n",
]


def interactions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build an interaction log from ``(user, step, seconds after START_TIMESTAMP, action)`` tuples.

    Rows whose action is a submission status are tagged as submissions, and the rest as events.
    """
    log_rows = [
        (
            SUBMISSION if action in SUBMISSION_STATUSES else EVENT,
            user,
            step,
            START_TIMESTAMP + offset,
            action,
        )
        for user, step, offset, action in rows
    ]
    return create_small_dataframe(spark, log_rows, INTERACTION_SCHEMA)


def make_arrow_table(rows: list[tuple], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema_ddl.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``<name>.parquet``, as the jobs expect, and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Return the bytes of a zip archive containing the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_deliveries(contents: list) -> list[tuple]:
    """Build delivery rows for the given contents, with repeated file names and tied delivery timestamps."""
    return [
        (
            100 - index,
            f"export_{index % 4}",
            datetime.datetime(2024, 9, 1 + index // 6),
            content,
        )
        for index, content in enumerate(contents)
    ]


def _make_archives() -> list[bytes | None]:
    members = {
        f"logs/part_{index}.csv": text
        for index, text in enumerate(LOG_TEXTS)
        if text is not None
    }
    valid_zip = make_zip_archive(
        {"good.csv": LOG_TEXTS[-1], "later.csv": f"{LOG_HEADER}\n7,7,7,viewed\n"},
        zipfile.ZIP_STORED,
    )
    return [
        None,
        valid_zip,
        make_zip_archive(
            {
                **members,
                "logs/": "",
                "notes.txt": LOG_TEXTS[-1],
                "UPPER.CSV": LOG_TEXTS[-1],
            }
        ),
        make_zip_archive(
            {
                "latin.csv": f"{LOG_HEADER}\n1,2,3,viewed\n1,2,4,vué\n".encode(
                    "latin-1"
                ),
                "ok.csv": LOG_TEXTS[-2],
            }
        ),
        b"",
        valid_zip[:-30],
        valid_zip.replace(b"7,7,7", b"7,8,7"),
        make_zip_archive({}),
    ]


def _generate_logs(
    rng: random.Random, user_ids: list[int]
) -> tuple[pa.Table, pa.Table]:
    """Generate event and submission logs.

    Timestamps cluster at hour, day and window boundaries and span the start of daylight saving time.
    """
    boundary_offsets = [
        0,
        0,
        1,
        2,
        59,
        HOUR - 1,
        HOUR,
        6 * HOUR,
        DAY - 1,
        DAY,
        2 * DAY - 1,
        2 * DAY,
        2 * DAY + 1,
        9 * DAY,
    ]
    actions_by_log = {
        EVENT: [*EVENT_ACTIONS * 4, None, "", "Viewed", "passed ", "correct"],
        SUBMISSION: [*SUBMISSION_STATUSES * 5, None, "Correct", "passed"],
    }
    rows = {EVENT: [], SUBMISSION: []}
    for index, user_id in enumerate(user_ids):
        start = 1_709_942_400 + rng.choice(
            [0, 0, 1, DAY - 1, 2 * DAY, 3 * DAY, rng.randrange(20 * DAY)]
        )
        for log, actions in actions_by_log.items():
            delay = rng.choice([0, 0, 0, 3 * DAY])
            for _ in range(500 if index == 0 else rng.choice([0, 1, 2, 3, 4, 12, 40])):
                offset = rng.choice(
                    [*boundary_offsets, *(rng.randrange(3 * DAY) for _ in range(10))]
                )
                row = (
                    user_id,
                    rng.choice([1, 1, rng.randrange(1, 15)]),
                    start + delay + offset,
                    rng.choice(actions),
                )
                rows[log] += [row] * rng.choice([1, 1, 1, 2, 5])
        if index % 4 == 1:
            rows[SUBMISSION] += [
                (user_id, step, start + step // 3 * DAY, "correct")
                for step in range(1, 41 + index % 3)
            ]
    for log_rows in rows.values():
        rng.shuffle(log_rows)
    return tuple(make_arrow_table(rows[log], schema.LOG_SCHEMA[log]) for log in rows)


def _generate_course(rng: random.Random) -> pa.Table:
    values_by_type = {
        "bigint": [None, 1, 2, 2**40],
        "int": [None, 1, 2, 3],
        "double": [None, NAN, 0.1, 0.1, 0.7, -3.0, 100_000.25, 100_000.5],
        "boolean": [None, True, False],
        "string": EDGE_CASE_STRINGS,
    }
    blocks = [
        None,
        "text",
        "Text",
        "choice",
        "code",
        "correct",
        "it's a `quiz`.v2",
        "",
        "choice",
        "text",
        "code",
    ]
    rows = []
    for step, block in enumerate(blocks, start=1):
        row = {
            name: rng.choice(values_by_type[dtype])
            for name, dtype in schema.COURSE_TYPES.items()
        }
        if step in (4, 5):
            row.update(
                {
                    name: rows[-1][name]
                    for name in row
                    if name.startswith(("lesson_", "section_"))
                }
            )
        rows.append(
            {
                **row,
                "step_id": step,
                "lesson_id": step // 3,
                "section_id": step // 7,
                "step_block_name": block,
            }
        )
    return make_arrow_table([tuple(row.values()) for row in rows], schema.COURSE_SCHEMA)


def format_course_export(course: pa.Table, line_terminator: str = "\n") -> str:
    """Format a course table as the platform's CSV export, with raw column names and numeric flags."""
    raw_names = {
        "step_actions_submit": "step_actions.submit_#",
        "step_block_video_duration": "step_block.video.duration",
    }
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow([raw_names.get(name, name) for name in course.column_names])
    for row in course.to_pylist():
        row.update(
            {
                name: row[name] * 2.0
                for name in schema.NUMERIC_FLAGS
                if row[name] is not None
            }
        )
        writer.writerow(row.values())
    return buffer.getvalue()


def _make_course_files(course: pa.Table) -> pa.Table:
    ragged_csv = (
        "\N{BYTE ORDER MARK}note,step_worth,step_id,step_position,step_is_solutions_unlocked,step_viewed_by\r\n"
        'a,0,1,1,True,n/a\r\n"b\r\nc",NaN,2,99999999999,true,1e3\r\n\r\nd,1,,1,False,1\r\ne,1,x,1,?,1\r\n'
        "f,1,3,1\r\ng,0.0,4,,,,extra\r\nh,many,1,-2,False,-0.5"
    )
    files = {
        "lf": format_course_export(course),
        "crlf": format_course_export(course, "\r\n"),
        "ragged": ragged_csv,
        "void": "",
    }
    return make_arrow_table(list(files.items()), schema.COURSE_FILE_SCHEMA)


def _generate_stored_features(
    rng: random.Random, user_ids: list[int], extra_column: str
) -> pa.Table:
    numeric_columns = f"pretest_score video_minutes forum_posts prior_courses {extra_column} mobile_share latency_ms utc_offset"
    values_by_column = {
        "user_id bigint": [*user_ids, 404],
        **{
            f"{name} double": [None, NAN, 0.1, -1.0, 1e-300, 1 / 3, 12_345_678.9]
            for name in numeric_columns.split()
        },
        "form_version double": [3.0],
        "legacy_index double": [None],
        "email_confirmed boolean": [None, True, False],
        "has_avatar boolean": [None, True, False],
        "device string": EDGE_CASE_STRINGS,
        "goal_note string": EDGE_CASE_STRINGS,
    }
    rows = [tuple(map(rng.choice, values_by_column.values())) for _ in user_ids]
    return make_arrow_table(rows + rows[:2], ", ".join(values_by_column))


def generate_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables with skewed keys: one user has a third of the log rows and one step has two thirds."""
    rng = random.Random(seed)
    train_ids = [7, -5, 0, 2**62, *range(10, 50)]
    scoring_ids = [11, 13, *range(100, 115)]
    events, submissions = _generate_logs(rng, train_ids)
    scoring_events, scoring_submissions = _generate_logs(rng, scoring_ids)
    course = _generate_course(rng)

    epoch = datetime.datetime(1970, 1, 1)
    cutoffs = [
        (
            row["user_id"],
            epoch
            + datetime.timedelta(seconds=row["timestamp"], microseconds=offset_us),
        )
        for row in rng.sample(events.to_pylist(), 30)
        for offset_us in (-1, 0, 0, 500_001)
    ]
    cutoffs += [
        (7, None),
        (404, epoch),
        (7, epoch - datetime.timedelta(microseconds=1)),
    ]
    edge_scores = [None, NAN, -0.1, 1.5, 0.0, 1.0, 0.5, 0.3, 0.1 + 0.2, 1e-300]
    scores = [
        (user, rng.choice([*edge_scores, rng.random()]), report)
        for report in (0, 1)
        for user in [*train_ids, 404] * 3
    ]
    scores += [(user, 0.25, report) for report in (2, 3) for user in train_ids] + [
        (7, NAN, 4),
        (0, 0.9, 5),
    ]
    return {
        "step_events": events,
        "step_submissions": submissions,
        "scoring_events": scoring_events,
        "scoring_submissions": scoring_submissions,
        "course_steps": course,
        "course_files": _make_course_files(course),
        "log_files": make_arrow_table(
            make_deliveries([*LOG_TEXTS, None, LOG_HEADER]), schema.LOG_FILE_SCHEMA
        ),
        "log_archives": make_arrow_table(
            make_deliveries(_make_archives()), schema.LOG_ARCHIVE_SCHEMA
        ),
        "cutoff_requests": make_arrow_table(
            [(n, *row) for n, row in enumerate(cutoffs)], schema.CUTOFF_REQUEST_SCHEMA
        ),
        "outside_scores": make_arrow_table(scores, schema.SCORE_SCHEMA),
        "stored_features_train": _generate_stored_features(
            rng, train_ids, "hint_requests"
        ),
        "stored_features_scoring": _generate_stored_features(
            rng, scoring_ids + train_ids[:10], "referrals"
        ),
    }
