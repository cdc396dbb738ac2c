"""Small lexicons built for the tests (made up; they mirror the tables' layouts)."""

from tidings.operators.text import Lexicons

CONTRACTIONS = [
    ("don’t", "do not"), ("I’m", "I am"), ("it’s", "it is"), ("isn’t", "is not"),
    ("gonna", "going to"), ("can’t", "cannot"), ("Can’t", "Can not"),
]
ABBREVIATION_LINES = [
    ("Common", 1, "btw,by the way"),
    ("Common", 2, 'asap,"as soon as possible"'),
    ("Common", 3, "tia,thanks in advance"),
    ("Common", 4, 'tia,"thank you in advance"\r'),
    ("Common", 5, "hand,have a nice day"),
    ("Common", 6, "w/ ,with"),
    ("Common", 7, 'quote,"he said ""buy"""'),
    ("Common", 8, "on my way,arriving soon"),
    ("Common", 9, "inc.,including"),
    ("Financial", 1, "CEO,chief executive officer"),
    ("Financial", 2, "btw,basis trade window"),
    ("Financial", 3, "VAR,vector autoregression"),
    ("Financial", 4, "VaR,value at risk"),
    ("Financial", 5, 'EBITDA,"earnings before interest, taxes"'),
    ("Financial", 6, "Inc.,Incorporated"),
]
EMOTICONS = [
    (":)", "smiling face", 1), (":-)", "smiling face, with nose", 2), (":-))", "very happy face", 3),
    (":D", "laughing, big grin", 4), (":‑D", "laughing, big grin", 5), ("XD", "laughing hard", 6),
    ("<3", "heart", 7), ("^_^", "joyful eyes", 8), ("(^_^)", "joyful face", 9), (":/", "skeptical", 10),
    (":3", "cute face", 11), ("\\o/", "cheering", 12),
]
EMOJI_NAMES = [
    (":rocket:", "🚀", 1), (":flame:", "🔥", 2), (":fire:", "🔥", 3), (":thumbs_up:", "👍", 4),
    (":thumbs_up_medium_tone:", "👍🏽", 5), (":flag_us:", "🇺🇸", 6), (":man_at_laptop:", "👨\u200d💻", 7),
    (":keycap_1:", "1️⃣", 8), (":keycap_star:", "*️⃣", 9), (":red_heart:", "❤️", 10), (":copyright:", "©", 11),
    (":rolling, laugh:", "🤣", 12),
]
STOP_WORDS = ["the", "is", "not", "up", "a", "the", "it", "be"]
LEMMA_FORMS = [
    ("stocks", "n", "stock", 1), ("were", "v", "be", 1), ("rising", "v", "rise", 1), ("rising", "n", "rising", 2),
    ("saw", "v", "see", 1), ("saw", "n", "saw", 2), ("leaves", "n", "leaf", 1), ("leaves", "v", "leave", 1),
    ("leaves", "n", "leaf", 1), ("stock", "n", "stock", 1),
]


def lexicons(spark, **options) -> Lexicons:
    return Lexicons(
        abbreviation_lines=spark.createDataFrame(ABBREVIATION_LINES, "lexicon string, line_no int, line string"),
        contractions=spark.createDataFrame(CONTRACTIONS, "phrase string, expansion string"),
        emoticons=spark.createDataFrame(EMOTICONS, "face string, label string, line int"),
        emoji_names=spark.createDataFrame(EMOJI_NAMES, "name string, symbol string, line int"),
        stop_words=spark.createDataFrame([(w,) for w in STOP_WORDS], "word string"),
        lemma_forms=spark.createDataFrame(LEMMA_FORMS, "form string, pos string, lemma string, rank int"),
        **options,
    )
