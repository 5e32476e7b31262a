"""DuckDB SQL stating what some analyses return, over the landed tables
registered as views ``wide_r1`` and ``wide_r2``.  Used to test the Spark jobs."""

from tally.layout import ROUND1

# Parsed count: the trimmed text when it is only decimal digits, else null.
def _num(c: str) -> str:
    return (f"CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$') "
            f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS BIGINT) END")


def _slots(groups: int) -> str:
    return ", ".join(
        f"{{'slot': {s}, 'surname': g{s:02d}_surname, 'given_name': g{s:02d}_given_name, "
        f"'votes': {_num(f'g{s:02d}_votes')}}}"
        for s in range(1, groups + 1)
    )


def _lines(table: str, round_no: int, groups: int) -> str:
    return f"""
  SELECT {round_no} AS round_no, dept_code AS department, circ_code AS constituency,
         commune_code AS commune, station_code AS station,
         {_num('registered')} AS registered, {_num('abstentions')} AS abstentions,
         {_num('voters')} AS voters, {_num('blank')} AS blank, {_num('spoiled')} AS spoiled,
         {_num('expressed')} AS expressed, [{_slots(groups)}] AS slots
  FROM (SELECT DISTINCT * FROM {table}
        WHERE dept_code IS NOT NULL AND circ_code IS NOT NULL
          AND commune_code IS NOT NULL AND station_code IS NOT NULL)"""


# Distinct station lines of both rounds, and their named candidate slots.
STATION_LINES_CTE = f"""
WITH lines AS ({_lines('wide_r1', 1, 12)}
  UNION ALL {_lines('wide_r2', 2, 2)}
),
cands AS (
  SELECT round_no, department, constituency, commune, station, expressed,
         s.slot AS slot, s.surname AS surname, s.given_name AS given_name, s.votes AS votes
  FROM (SELECT *, UNNEST(slots) AS s FROM lines)
  WHERE s.surname IS NOT NULL
)"""

VOTES_BY_DEPARTMENT_SQL = STATION_LINES_CTE + """
, v AS (SELECT round_no, department, surname, given_name, CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS votes
        FROM cands GROUP BY ALL),
  e AS (SELECT round_no, department, CAST(SUM(expressed) AS BIGINT) AS expressed FROM lines GROUP BY ALL)
SELECT v.round_no, v.department, surname, given_name, votes, expressed,
       CASE WHEN expressed <> 0 THEN (20000 * votes + expressed) // (2 * expressed) END AS share_bp
FROM v JOIN e USING (round_no, department)
"""

PARTICIPATION_BY_DEPARTMENT_SQL = STATION_LINES_CTE + """
, t AS (SELECT round_no, department, COUNT(*) AS stations,
               CAST(SUM(registered) AS BIGINT) AS registered, CAST(SUM(voters) AS BIGINT) AS voters,
               CAST(SUM(abstentions) AS BIGINT) AS abstentions, CAST(SUM(blank) AS BIGINT) AS blank,
               CAST(SUM(spoiled) AS BIGINT) AS spoiled, CAST(SUM(expressed) AS BIGINT) AS expressed
        FROM lines GROUP BY ALL)
SELECT round_no, department, stations, registered, voters, abstentions, blank, spoiled, expressed,
       CASE WHEN registered <> 0 THEN (20000 * voters + registered) // (2 * registered) END AS turnout_bp,
       CASE WHEN registered <> 0 THEN (20000 * abstentions + registered) // (2 * registered) END AS abstention_bp,
       CASE WHEN voters <> 0 THEN (20000 * blank + voters) // (2 * voters) END AS blank_bp,
       CASE WHEN voters <> 0 THEN (20000 * spoiled + voters) // (2 * voters) END AS spoiled_bp,
       CASE WHEN voters <> 0 THEN (20000 * expressed + voters) // (2 * voters) END AS expressed_bp
FROM t
"""

PARTICIPATION_BY_CONSTITUENCY_SQL = STATION_LINES_CTE + """
, t AS (SELECT round_no, department, constituency, COUNT(*) AS stations,
               CAST(SUM(registered) AS BIGINT) AS registered, CAST(SUM(voters) AS BIGINT) AS voters,
               CAST(SUM(abstentions) AS BIGINT) AS abstentions, CAST(SUM(blank) AS BIGINT) AS blank,
               CAST(SUM(spoiled) AS BIGINT) AS spoiled, CAST(SUM(expressed) AS BIGINT) AS expressed
        FROM lines GROUP BY ALL)
SELECT round_no, department, constituency, stations, registered, voters, abstentions, blank, spoiled, expressed,
       CASE WHEN registered <> 0 THEN (20000 * voters + registered) // (2 * registered) END AS turnout_bp,
       CASE WHEN registered <> 0 THEN (20000 * abstentions + registered) // (2 * registered) END AS abstention_bp,
       CASE WHEN voters <> 0 THEN (20000 * blank + voters) // (2 * voters) END AS blank_bp,
       CASE WHEN voters <> 0 THEN (20000 * spoiled + voters) // (2 * voters) END AS spoiled_bp,
       CASE WHEN voters <> 0 THEN (20000 * expressed + voters) // (2 * voters) END AS expressed_bp
FROM t
"""

CANDIDATE_RANK_BY_DEPARTMENT_SQL = STATION_LINES_CTE + """
, v AS (SELECT round_no, department, surname, given_name, CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS votes
        FROM cands GROUP BY ALL)
SELECT round_no, department, surname, given_name, votes,
       CAST(RANK() OVER (PARTITION BY round_no, department ORDER BY votes DESC) AS BIGINT) AS rank
FROM v
"""

NATIONAL_TOTALS_SQL = STATION_LINES_CTE + """
, v AS (SELECT round_no, surname, given_name, CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS votes
        FROM cands GROUP BY ALL),
  e AS (SELECT round_no, CAST(SUM(expressed) AS BIGINT) AS expressed FROM lines GROUP BY ALL)
SELECT v.round_no, surname, given_name, votes,
       CASE WHEN expressed <> 0 THEN (20000 * votes + expressed) // (2 * expressed) END AS share_bp,
       CAST(RANK() OVER (PARTITION BY v.round_no ORDER BY votes DESC) AS BIGINT) AS rank
FROM v JOIN e USING (round_no)
"""

def _long_table(table: str, round_no: int, groups: int) -> str:
    return f"""
SELECT {round_no} AS round_no, dept_code AS department, circ_code AS constituency, commune_code AS commune,
       station_code AS station, {_num('registered')} AS registered, {_num('abstentions')} AS abstentions,
       {_num('voters')} AS voters, {_num('blank')} AS blank, {_num('spoiled')} AS spoiled,
       {_num('expressed')} AS expressed, s.surname AS surname, s.given_name AS given_name, s.votes AS votes
FROM (SELECT *, UNNEST([{_slots(groups)}]) AS s FROM {table}
      WHERE dept_code IS NOT NULL AND circ_code IS NOT NULL
        AND commune_code IS NOT NULL AND station_code IS NOT NULL)
"""


# Long tables: one row per keyed line and slot (lines not deduplicated).
TIDY_ROUND1_SQL = _long_table("wide_r1", 1, 12)
TIDY_ALL_ROUNDS_SQL = _long_table("wide_r1", 1, 12) + " UNION ALL " + _long_table("wide_r2", 2, 2)
TIDY_ROUND2_SQL = _long_table("wide_r2", 2, 2)

VOTES_ALL_LEVELS_SQL = STATION_LINES_CTE + """
SELECT round_no,
       CASE WHEN GROUPING(department) = 1 THEN 'national'
            WHEN GROUPING(station) = 0 THEN 'station'
            WHEN GROUPING(constituency) = 0 THEN 'constituency'
            WHEN GROUPING(commune) = 0 THEN 'commune'
            ELSE 'department' END AS level,
       department, constituency, commune, station, surname, given_name,
       CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS votes
FROM cands
GROUP BY GROUPING SETS (
  (round_no, surname, given_name),
  (round_no, department, surname, given_name),
  (round_no, department, constituency, surname, given_name),
  (round_no, department, commune, surname, given_name),
  (round_no, department, constituency, commune, station, surname, given_name))
"""

TURNOUT_CHANGE_BY_DEPARTMENT_SQL = STATION_LINES_CTE + """
, t AS (SELECT round_no, department, SUM(voters) AS v, SUM(registered) AS r FROM lines GROUP BY ALL),
  b AS (SELECT round_no, department,
               CASE WHEN r <> 0 THEN CAST((20000 * v + r) // (2 * r) AS BIGINT) END AS bp FROM t),
  r1 AS (SELECT department, bp FROM b WHERE round_no = 1),
  r2 AS (SELECT department, bp FROM b WHERE round_no = 2)
SELECT COALESCE(r1.department, r2.department) AS department, r1.bp AS turnout_r1_bp, r2.bp AS turnout_r2_bp,
       r2.bp - r1.bp AS change_bp
FROM r1 FULL OUTER JOIN r2 ON r1.department = r2.department
"""

REGISTRATION_DRIFT_SQL = STATION_LINES_CTE + """
, reg AS (SELECT round_no, department, constituency, commune, station, MIN(registered) AS registered
          FROM lines GROUP BY ALL),
  r1 AS (SELECT * FROM reg WHERE round_no = 1),
  r2 AS (SELECT * FROM reg WHERE round_no = 2)
SELECT COALESCE(r1.department, r2.department) AS department,
       COALESCE(r1.constituency, r2.constituency) AS constituency,
       COALESCE(r1.commune, r2.commune) AS commune,
       COALESCE(r1.station, r2.station) AS station,
       r1.registered AS registered_r1, r2.registered AS registered_r2
FROM r1 FULL OUTER JOIN r2
  ON r1.department = r2.department AND r1.constituency = r2.constituency
 AND r1.commune = r2.commune AND r1.station = r2.station
WHERE r1.registered IS DISTINCT FROM r2.registered
"""

SPLIT_COMMUNES_SQL = STATION_LINES_CTE + """
SELECT department, commune, COUNT(DISTINCT constituency) AS constituencies, COUNT(DISTINCT station) AS stations
FROM lines WHERE round_no = 1
GROUP BY ALL HAVING COUNT(DISTINCT constituency) >= 2
"""

SHARE_HISTOGRAM_SQL = STATION_LINES_CTE + """
SELECT surname, given_name, CAST(LEAST((20 * votes) // expressed, 19) AS INTEGER) AS bucket, COUNT(*) AS stations
FROM cands WHERE round_no = 1 AND expressed > 0 AND votes IS NOT NULL
GROUP BY ALL
"""

ABSTENTION_RANKING_SQL = STATION_LINES_CTE + """
, t AS (SELECT round_no, department, CAST(SUM(abstentions) AS BIGINT) AS abstentions,
               CAST(SUM(registered) AS BIGINT) AS registered FROM lines GROUP BY ALL)
SELECT round_no, department, abstentions, registered,
       CASE WHEN registered <> 0 THEN (20000 * abstentions + registered) // (2 * registered) END AS abstention_bp,
       CAST(RANK() OVER (PARTITION BY round_no ORDER BY
            CASE WHEN registered <> 0 THEN abstentions::DOUBLE / registered END DESC NULLS LAST) AS BIGINT) AS rank
FROM t
"""

INVALID_BALLOT_HOTSPOTS_SQL = STATION_LINES_CTE + """
, t AS (SELECT round_no, department, commune, CAST(SUM(blank) AS BIGINT) AS blank,
               CAST(SUM(spoiled) AS BIGINT) AS spoiled, CAST(SUM(voters) AS BIGINT) AS voters
        FROM lines GROUP BY ALL),
  k AS (SELECT *, COALESCE(blank, 0) + COALESCE(spoiled, 0) AS invalid FROM t WHERE voters <> 0),
  r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY round_no ORDER BY invalid::DOUBLE / voters DESC,
                                     department, commune) AS position FROM k)
SELECT round_no, CAST(position AS BIGINT) AS position, department, commune, blank, spoiled, voters,
       (20000 * invalid + voters) // (2 * voters) AS invalid_bp
FROM r WHERE position <= 10
"""

STATION_COUNT_CONTRADICTIONS_SQL = STATION_LINES_CTE + """
, checked AS (
  SELECT round_no, department AS dept_code, constituency AS circ_code, commune AS commune_code,
         station AS station_code, registered, abstentions, voters, blank, spoiled, expressed,
         CAST(COALESCE(list_sum([s.votes FOR s IN slots IF s.surname IS NOT NULL AND s.votes IS NOT NULL]), 0) AS BIGINT)
           AS votes_total,
         COALESCE(voters = blank + spoiled + expressed, FALSE) AS ballots_ok,
         COALESCE(registered = voters + abstentions, FALSE) AS registered_ok,
         COALESCE(len([s FOR s IN slots IF s.surname IS NOT NULL AND s.votes IS NULL]) = 0
                  AND COALESCE(list_sum([s.votes FOR s IN slots IF s.surname IS NOT NULL]), 0) = expressed, FALSE)
           AS votes_ok
  FROM lines)
SELECT * FROM checked WHERE NOT (ballots_ok AND registered_ok AND votes_ok)
"""

VOTES_BY_REGION_SQL = STATION_LINES_CTE + """
, d AS (SELECT l.round_no, r.region_code, l.department, SUM(l.expressed) AS expressed
        FROM lines l LEFT JOIN departments r ON r.dept_code = l.department GROUP BY ALL),
  e AS (SELECT round_no, region_code, CAST(SUM(expressed) AS BIGINT) AS expressed FROM d GROUP BY ALL),
  v AS (SELECT c.round_no, r.region_code, c.surname, c.given_name, CAST(COALESCE(SUM(c.votes), 0) AS BIGINT) AS votes
        FROM cands c LEFT JOIN departments r ON r.dept_code = c.department GROUP BY ALL)
SELECT v.round_no, v.region_code, surname, given_name, votes, expressed,
       CASE WHEN expressed <> 0 THEN (20000 * votes + expressed) // (2 * expressed) END AS share_bp
FROM v JOIN e ON v.round_no = e.round_no AND v.region_code IS NOT DISTINCT FROM e.region_code
"""

CONSTITUENCY_COUNTS_SQL = STATION_LINES_CTE + """
, s AS (SELECT round_no, department, COUNT(DISTINCT constituency) AS seen FROM lines GROUP BY ALL)
SELECT round_no, department, seen, CAST(r.constituencies AS BIGINT) AS on_record,
       seen IS DISTINCT FROM CAST(r.constituencies AS BIGINT) AS differs
FROM s LEFT JOIN departments r ON r.dept_code = s.department
"""


def _literal_rows() -> str:
    """wide_r1 with its 28-name header line read as one more data row."""
    names = ROUND1.column_names()
    header = ", ".join(
        (f"'{n}'" if i < ROUND1.header_width else "NULL") + f" AS {n}" for i, n in enumerate(names)
    )
    return f"SELECT {header} UNION ALL SELECT * FROM wide_r1"


# The original round-1 transform's rows: header read as data, slots 1-11,
# counts joined back on the packed key (m*m rows per slot), no parsing.
TIDY_ROUND1_LITERAL_SQL = f"""
WITH w AS ({_literal_rows()}),
k AS (SELECT *, dept_code || '/' || circ_code || '/' || commune_code || '/' || station_code AS station_key FROM w),
facts AS (SELECT station_key, registered, abstentions, voters, blank, spoiled, expressed FROM k),
votes AS (
  SELECT station_key, s.surname AS surname, s.given_name AS given_name, s.votes AS votes
  FROM (SELECT station_key, UNNEST([{", ".join(
      f"{{'surname': g{s:02d}_surname, 'given_name': g{s:02d}_given_name, 'votes': g{s:02d}_votes}}"
      for s in range(1, 12))}]) AS s FROM k))
SELECT 1 AS round_no,
       string_split(f.station_key, '/')[1] AS department, string_split(f.station_key, '/')[2] AS constituency,
       string_split(f.station_key, '/')[3] AS commune, string_split(f.station_key, '/')[4] AS station,
       registered, abstentions, voters, blank, spoiled, expressed, surname, given_name, votes
FROM facts f JOIN votes v ON f.station_key = v.station_key
"""

_DEPT_VOTES = """
, v AS (SELECT round_no, department, surname, given_name, CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS votes
        FROM cands GROUP BY ALL),
  e AS (SELECT round_no, department, CAST(SUM(expressed) AS BIGINT) AS expressed FROM lines GROUP BY ALL),
  ve AS (SELECT v.*, e.expressed FROM v JOIN e USING (round_no, department))"""

STRONGHOLDS_SQL = STATION_LINES_CTE + _DEPT_VOTES + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY round_no, surname, given_name ORDER BY
          CASE WHEN expressed <> 0 THEN votes::DOUBLE / expressed END DESC NULLS LAST, department) AS position
        FROM ve)
SELECT round_no, surname, given_name, CAST(position AS BIGINT) AS position, department, votes, expressed,
       CASE WHEN expressed <> 0 THEN (20000 * votes + expressed) // (2 * expressed) END AS share_bp
FROM r WHERE position <= 3
"""

CAMPAIGN_TARGETS_SQL = STATION_LINES_CTE + _DEPT_VOTES + """
, g AS (SELECT *, MAX(votes) OVER (PARTITION BY round_no, department) AS leader_votes FROM v),
  r AS (SELECT *, leader_votes - votes AS gap,
               ROW_NUMBER() OVER (PARTITION BY round_no, surname, given_name
                                  ORDER BY leader_votes - votes, department) AS position
        FROM g WHERE leader_votes - votes > 0)
SELECT round_no, surname, given_name, CAST(position AS BIGINT) AS position, department, votes, leader_votes, gap
FROM r WHERE position <= 3
"""

VICTORY_MARGIN_SQL = STATION_LINES_CTE + _DEPT_VOTES + """
, o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY round_no, department
                                     ORDER BY votes DESC, surname NULLS FIRST, given_name NULLS FIRST) AS pos
        FROM ve),
  t AS (SELECT round_no, department,
               MAX(CASE WHEN pos = 1 THEN surname END) AS leader_surname,
               MAX(CASE WHEN pos = 1 THEN given_name END) AS leader_given_name,
               MAX(CASE WHEN pos = 1 THEN votes END) AS leader_votes,
               MAX(CASE WHEN pos = 2 THEN votes END) AS second_votes,
               MAX(expressed) AS expressed
        FROM o GROUP BY ALL)
SELECT round_no, department, leader_surname, leader_given_name, leader_votes, second_votes,
       leader_votes - second_votes AS margin,
       CASE WHEN expressed <> 0 THEN (20000 * (leader_votes - second_votes) + expressed) // (2 * expressed) END
         AS margin_bp
FROM t
"""

ROUND_SWING_SQL = STATION_LINES_CTE + _DEPT_VOTES + """
, s AS (SELECT *, CASE WHEN expressed <> 0 THEN (20000 * votes + expressed) // (2 * expressed) END AS bp FROM ve)
SELECT a.department, a.surname, a.given_name, a.bp AS share_r1_bp, b.bp AS share_r2_bp, b.bp - a.bp AS change_bp
FROM s a JOIN s b ON a.round_no = 1 AND b.round_no = 2 AND a.department = b.department
 AND a.surname = b.surname AND a.given_name IS NOT DISTINCT FROM b.given_name
"""

SHARE_GRID_SQL = STATION_LINES_CTE + """
SELECT department, CAST(SUM(expressed) AS BIGINT) AS expressed, """ + ",\n       ".join(
    f"CASE WHEN SUM(expressed) <> 0 THEN (20000 * COALESCE(SUM(slots[{s}].votes), 0) + SUM(expressed)) "
    f"// (2 * SUM(expressed)) END AS share_s{s:02d}_bp"
    for s in range(1, 13)
) + """
FROM lines WHERE round_no = 1 GROUP BY department
"""

TOP_STATIONS_SQL = STATION_LINES_CTE + """
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY surname, given_name ORDER BY votes::DOUBLE / expressed DESC,
                                     department, constituency, commune, station, expressed) AS position
        FROM cands WHERE round_no = 1 AND expressed > 0 AND votes IS NOT NULL)
SELECT surname, given_name, CAST(position AS BIGINT) AS position, department, constituency, commune, station,
       votes, expressed, (20000 * votes + expressed) // (2 * expressed) AS share_bp
FROM r WHERE position <= 5
"""

REPEATED_LINES_SQL = """
WITH d AS (SELECT *, COUNT(*) AS copies FROM wide_r2
           WHERE dept_code IS NOT NULL AND circ_code IS NOT NULL
             AND commune_code IS NOT NULL AND station_code IS NOT NULL
           GROUP BY ALL)
SELECT *, COUNT(*) OVER (PARTITION BY dept_code, circ_code, commune_code, station_code) > 1 AS conflict FROM d
"""
