"""Log constants and the schemas of all input tables."""

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Length of the feature window in seconds, starting at a user's first row. The end is inclusive.
EARLY_WINDOW = 2 * DAY
# A user has completed the course after solving more than this many distinct steps.
COMPLETION_THRESHOLD = 40
DEFAULT_SEED = 2024

TRAIN, SCORING = COHORTS = ("train", "scoring")
EVENT, SUBMISSION = LOGS = ("event", "submission")

# Action values of each log. ``ACTIONS`` lists all six in tie-break order for rows with the same timestamp.
EVENT_ACTIONS = ("discovered", "viewed", "started_attempt", "passed")
SUBMISSION_STATUSES = ("wrong", "correct")
ACTIONS = ("discovered", "viewed", "started_attempt", "wrong", "passed", "correct")

LOG_ACTIONS = {EVENT: EVENT_ACTIONS, SUBMISSION: SUBMISSION_STATUSES}
ACTION_COLUMN = {EVENT: "action", SUBMISSION: "submission_status"}
LOG_NUMBERS = ("user_id", "step_id", "timestamp")

# Course table columns by role. The role determines which aggregates apply to a column.
COURSE_IDS = ("step_id", "lesson_id", "section_id", "unit_id", "assignment_id")
COURSE_POSITIONS = ("step_position", "unit_position", "section_position")
COURSE_MEASURES = (
    "step_correct_ratio",
    "step_discussions_count",
    "step_max_submissions_count",
    "step_passed_by",
    "step_viewed_by",
    "step_solutions_unlocked_attempts",
    "step_variation",
    "step_variations_count",
    "step_block_video_duration",
    "step_block_options_code_templates_header_lines_count_r",
    "step_block_options_execution_memory_limit",
    "step_block_options_execution_time_limit",
    "step_block_options_limits_r_memory",
    "step_block_options_limits_r_time",
    "lesson_abuse_count",
    "lesson_discussions_count",
    "lesson_epic_count",
    "lesson_passed_by",
    "lesson_viewed_by",
    "lesson_time_to_complete",
    "lesson_vote_delta",
)
COURSE_FLAGS = (
    "step_has_submissions_restrictions",
    "step_is_solutions_unlocked",
    "step_worth",
    "step_actions_submit",
)
COURSE_TEXTS = (
    "step_block_name",
    "step_block_options_is_multiple_choice",
    "step_block_options_is_run_user_code_allowed",
    "lesson_title",
    "section_title",
)
# Flags that the platform exports as numbers. They are true unless explicitly zero.
NUMERIC_FLAGS = ("step_worth", "step_actions_submit")

COURSE_TYPES = {
    **dict.fromkeys(COURSE_IDS, "bigint"),
    **dict.fromkeys(COURSE_POSITIONS, "int"),
    **dict.fromkeys(COURSE_MEASURES, "double"),
    **dict.fromkeys(COURSE_FLAGS, "boolean"),
    **dict.fromkeys(COURSE_TEXTS, "string"),
}

COURSE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in COURSE_TYPES.items()
)
LOG_SCHEMA = {
    log: f"user_id bigint, step_id bigint, timestamp bigint, {column} string"
    for log, column in ACTION_COLUMN.items()
}
LOG_FILE_SCHEMA = (
    "delivery_id bigint, file_name string, delivered_at timestamp_ntz, content string"
)
LOG_ARCHIVE_SCHEMA = (
    "delivery_id bigint, file_name string, delivered_at timestamp_ntz, content binary"
)
COURSE_FILE_SCHEMA = "file_name string, content string"
CUTOFF_REQUEST_SCHEMA = "request_id bigint, user_id bigint, last_date timestamp_ntz"
SCORE_SCHEMA = "user_id bigint, is_gone double, submit_num int"
