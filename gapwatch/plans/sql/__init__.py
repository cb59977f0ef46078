"""DuckDB SQL stating what a query returns, over the tables registered as
views under their names.  Each file is named for what it computes and is
formulated independently of the Spark plan, to check it.

``monitored_poses.sql`` is the monitor itself, a relation named
``monitored``; ``frame_checks.sql`` is the frame validation of raw pose
records, named ``checked``.  Files that read them get them as CTEs.
"""

from __future__ import annotations

import re
from importlib import resources

SWEEP_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def monitored(stop: float = 3.0, warn: float = 4.0) -> str:
    """The monitor as one SELECT, for the given thresholds."""
    return _text("monitored_poses").replace("{stop}", repr(float(stop))).replace("{warn}", repr(float(warn)))


def load(name: str, stop: float = 3.0, warn: float = 4.0) -> str:
    """The full SQL of ``<name>.sql`` with the relations it reads prepended."""
    body = _text(name)
    ctes = []
    if re.search(r"\bmonitored\b", body):
        ctes.append(f"monitored AS ({monitored(stop, warn)})")
    if re.search(r"\bchecked\b", body):
        ctes.append(f"checked AS ({_text('frame_checks')})")
    if not ctes:
        return body
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if code.upper().startswith("WITH"):
        return "WITH " + ", ".join(ctes) + ", " + code[4:]
    return "WITH " + ", ".join(ctes) + "\n" + code


def threshold_sweep(thresholds=SWEEP_THRESHOLDS) -> str:
    """Stops and circles per scene for every stop threshold."""
    parts = [
        f"SELECT {float(t)!r} AS t, scene, count(*) FILTER (WHERE command = 'stop') AS stops, "
        f"count(*) FILTER (WHERE command = 'circle') AS circles FROM ({monitored(t, t)}) GROUP BY scene"
        for t in thresholds
    ]
    return "\nUNION ALL\n".join(parts)


def broker_monitor_records() -> str:
    """Framed command and colour records the monitor emits on the accepted
    raw pose records (scene = partition, seq = offset)."""
    accepted = _text("accepted_poses")
    body = monitored().replace("FROM pose_log", "FROM accepted_poses")
    return (
        f"WITH checked AS ({_text('frame_checks')}), accepted_poses AS ({accepted}), monitored AS ({body})\n"
        "SELECT CAST(scene AS INTEGER) AS partition, seq AS \"offset\", key, 'fleet.movement-commands' AS topic,\n"
        "       '000000002A' || CASE command WHEN 'stop' THEN repeat('0', 96)\n"
        "            ELSE '000000000000F03F' || repeat('0', 64) || '000000000000F03F' END AS value_hex\n"
        "FROM monitored WHERE command IS NOT NULL\n"
        "UNION ALL\n"
        "SELECT CAST(scene AS INTEGER), seq, key, 'fleet.background-color',\n"
        "       '000000002B' || CASE color WHEN 'red' THEN 'FE030000' WHEN 'yellow' THEN 'F403F40300' ELSE '00FE0300' END\n"
        "FROM monitored WHERE color IS NOT NULL"
    )


def json_monitor_emissions() -> str:
    """Emissions of the monitor on the position envelopes (scene =
    partition, seq = offset, coordinates rounded to float32); envelopes
    without a record key name no robot and are left out."""
    poses = (
        "SELECT CAST(partition AS BIGINT) AS scene, \"offset\" AS seq, CAST(NULL AS TIMESTAMP) AS ts, key, "
        "CAST(x AS FLOAT) AS x, CAST(y AS FLOAT) AS y FROM classified WHERE kind = 'position' AND key IS NOT NULL"
    )
    body = monitored().replace("FROM pose_log", "FROM json_poses")
    return (
        f"WITH classified AS ({_text('classified_envelopes')}), json_poses AS ({poses}), monitored AS ({body})\n"
        "SELECT CAST(scene AS INTEGER) AS partition, seq AS \"offset\", key, distance, 'movement' AS kind, command AS value\n"
        "FROM monitored WHERE command IS NOT NULL\n"
        "UNION ALL\n"
        "SELECT CAST(scene AS INTEGER), seq, key, distance, 'color', color FROM monitored WHERE color IS NOT NULL"
    )


def repeated_commands() -> str:
    """Commands and colours equal to the record before them in their partition."""
    return (
        f"WITH decoded AS ({_text('decoded_commands')}),\n"
        'stamped AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM command_records),\n'
        "ordered AS (\n"
        '    SELECT topic, partition, "offset", timestamp, key, kind, lag("offset") OVER w AS prev_offset,\n'
        "           lag(timestamp) OVER w AS prev_timestamp, lag(key) OVER w AS prev_key, lag(kind) OVER w AS prev_kind\n"
        '    FROM decoded JOIN stamped USING (topic, partition, "offset")\n'
        '    WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")\n'
        ")\n"
        "SELECT * EXCLUDE (prev_kind) FROM ordered\n"
        "WHERE kind = prev_kind AND kind IN ('stop', 'circle', 'red', 'yellow', 'green')"
    )


def command_parity() -> str:
    """Where recorded commands first depart from those the raw poses give."""
    place = 'row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") AS n'
    return (
        f"WITH expected AS (SELECT *, {place} FROM ({broker_monitor_records()})),\n"
        f'recorded AS (SELECT *, {place} FROM (SELECT DISTINCT topic, partition, "offset", key, value FROM command_records)),\n'
        "pairs AS (\n"
        '    SELECT topic, partition, n, e."offset" AS e, r."offset" AS r,\n'
        "           coalesce(encode(e.key) = r.key AND e.value_hex = hex(r.value), false) AS same\n"
        "    FROM expected e FULL JOIN recorded r USING (topic, partition, n)\n"
        ")\n"
        "SELECT topic, partition, count(e) AS expected, count(r) AS recorded,\n"
        "       coalesce(min(n) FILTER (WHERE NOT same) - 1, count(e)) AS agreeing,\n"
        "       arg_min_null(e, n) FILTER (WHERE NOT same) AS pose_offset,\n"
        "       arg_min_null(r, n) FILTER (WHERE NOT same) AS command_offset\n"
        "FROM pairs GROUP BY topic, partition"
    )


def bridged_poses() -> str:
    """Position envelopes with a key, and their numbers rounded to floats."""
    return (
        f"WITH classified AS ({_text('classified_envelopes')})\n"
        'SELECT partition, "offset", key, CAST(x AS FLOAT) AS x, CAST(y AS FLOAT) AS y, CAST(theta AS FLOAT) AS theta,\n'
        "       CAST(linear_velocity AS FLOAT) AS linear_velocity, CAST(angular_velocity AS FLOAT) AS angular_velocity\n"
        "FROM classified WHERE kind = 'position' AND key IS NOT NULL"
    )
