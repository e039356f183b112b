"""Commentary vocabulary: the Korean action words, periods and page layout.

The action words are the exact tokens the commentary writes; they must match
the source text byte for byte (after NFC normalisation).
"""

# Periods in play order, and the label of the whole-game scope.
PERIODS = ["1Q", "2Q", "3Q", "4Q", "OT"]
TOTAL = "TOTAL"
REGULAR_PERIOD_SECONDS = 600
OVERTIME_SECONDS = 300

# Action tokens of the commentary.
FG2_MADE = "2점슛성공"
FG2_MISSED = "2점슛시도"       # "attempt" in the feed means a miss
FG3_MADE = "3점슛성공"
FG3_MISSED = "3점슛시도"
FT_MADE = "자유투성공"
FT_MISSED = "자유투시도"
DUNK_MADE = "덩크슛성공"
OFF_REBOUND = "공격리바운드"
DEF_REBOUND = "수비리바운드"
ASSIST = "어시스트"
STEAL = "스틸"
BLOCK = "블록"
TURNOVER = "턴오버"
GOOD_DEFENSE = "굿디펜스"
FOUL = "파울"
FOUL_FREE_THROWS = "파울자유투"  # a foul that awards free throws; counted as a foul
OTHER_FOUL = "기타파울"
SUBSTITUTION = "교체"
SUB_IN = "교체(IN)"
SUB_OUT = "교체(OUT)"
FOULED_OUT = "5반칙"          # fifth-foul marker added to a play's text
TIMEOUT = "작전시간"

# Actions that box scores know; anything else is reported as unknown.
KNOWN_ACTIONS = [FG2_MADE, FG2_MISSED, FG3_MADE, FG3_MISSED, FT_MADE, FT_MISSED, DUNK_MADE,
                 OFF_REBOUND, DEF_REBOUND, ASSIST, STEAL, BLOCK, TURNOVER, GOOD_DEFENSE,
                 FOUL, OTHER_FOUL, SUBSTITUTION]

# Column of the wide sheet export for each action, in sheet order.
WIDE_ACTION_COLUMNS = [
    ("fg2_missed", FG2_MISSED), ("fg2_made", FG2_MADE), ("fg3_missed", FG3_MISSED),
    ("fg3_made", FG3_MADE), ("ft_missed", FT_MISSED), ("ft_made", FT_MADE),
    ("off_rebounds", OFF_REBOUND), ("def_rebounds", DEF_REBOUND), ("assists", ASSIST),
    ("steals", STEAL), ("blocks", BLOCK), ("dunk_made", DUNK_MADE), ("turnovers", TURNOVER),
    ("good_defense", GOOD_DEFENSE), ("fouls", FOUL), ("other_fouls", OTHER_FOUL),
]

# Total row label of published box-score tables.
BOX_TOTAL_ROW = "합계"

# Id of the element of a stored game page that holds everything read from it.
PAGE_ROOT_ID = "container"
