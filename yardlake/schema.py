"""Telemetry message schema, key columns and football domain constants."""

# The fields of a telemetry message and their Spark types. `timestamp` is in epoch milliseconds.
TELEMETRY_TYPES = {
    "game_id": "string",
    "play_id": "string",
    "play_status": "string",
    "player_id": "string",
    "player_name": "string",
    "position": "string",
    "team": "string",
    "x_coord": "double",
    "y_coord": "double",
    "speed_mph": "double",
    "acceleration_m_s2": "double",
    "heart_rate_bpm": "int",
    "stamina_pct": "double",
    "timestamp": "bigint",
}
TELEMETRY_FIELDS = tuple(TELEMETRY_TYPES)

# Play ids are not unique across games, so every key below starts with `game_id`.
PLAY_KEY = ("game_id", "play_id")
PLAYER_GAME_KEY = ("game_id", "player_id")
TRACK_KEY = (*PLAY_KEY, "player_id")
TICK_KEY = (*PLAY_KEY, "event_ms")

# A sample is one player's reading at one event time: `timestamp` in bronze, `event_ms` in silver.
RAW_SAMPLE_KEY = (*TRACK_KEY, "timestamp")
SAMPLE_KEY = (*TRACK_KEY, "event_ms")
VALUE_COLUMNS = tuple(name for name in TELEMETRY_FIELDS if name not in RAW_SAMPLE_KEY)

# Uniquely identifies a message within the Kafka topic.
MESSAGE_KEY = ("partition", "offset")

# Values that the feed uses for positions, play status and play ids.
RECEIVER = "WR"
CORNERBACK = "CB"
QUARTERBACK = "QB"
ACTIVE_PLAY_STATUS = "ACTIVO"
HUDDLE_PREFIX = "huddle"

TICK_MS = 200
# A larger gap between consecutive samples means at least two ticks are missing.
MAX_STEP_MS = 500
MAX_SPEED_MPH = 30

FIELD_LENGTH_YARDS = 120.0
FIELD_WIDTH_YARDS = 53.3
YARDS_PER_MILE = 1760
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
