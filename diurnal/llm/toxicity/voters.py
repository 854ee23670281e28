"""Labeling functions: lexicons and regexes that either flag a text or abstain. Each one may be noisy."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from diurnal.llm.toxicity.terms import STEM_LENGTHS, TermCounts, stem_length

# Common English abusive terms by category. Other languages and slang are learned from labels.
LEXICONS = {
    "insults": (
        "buffoon clown cretin dimwit dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons stupid"
    ),
    "contempt": "despicable disgrace disgusting pathetic repulsive revolting sickening useless vile worthless",
    "dehumanising": "cockroaches degenerate filth garbage parasite parasites scum scumbag subhuman trash vermin",
    "profanity": "arsehole asshole bastard bitch bullshit crap damn dickhead fuck* shit shitty wanker",
}
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so |an? )*(?:dumb|fool|idiot|loser|moron|pathetic|stupid|ugly)",
    "threat": r"(?i)\b(?:(?:i'll|i will|gonna|going to) (?:beat|hurt|kill|shoot) you|kill yourself|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"(?:[A-Z]{2,}!* ){3}[A-Z]{2,}!",
}

# The label model counts each combination of votes, of which there are at most 2**MAX_LABELING_FUNCTIONS.
MAX_LABELING_FUNCTIONS = 20


@dataclass(frozen=True)
class LabelingFunctions:
    """A lexicon flags texts containing any of its space-separated terms. A pattern (RE2) flags texts that match it."""

    lexicons: Mapping[str, str]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there can be at most {MAX_LABELING_FUNCTIONS} voters, the learned ones included"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, where bit `i` is the vote of `names[i]`."""
        term_masks: dict[str, int] = {}
        for bit, lexicon in enumerate(self.lexicons.values()):
            for term in lexicon.split():
                term_masks[term] = term_masks.get(term, 0) | 1 << bit
        matches = TermCounts.of(texts, pa.array(list(term_masks), pa.string()))
        vote_masks = np.zeros(len(texts), dtype=np.int64)
        np.bitwise_or.at(
            vote_masks,
            matches.rows,
            np.fromiter(term_masks.values(), np.int64)[matches.terms],
        )
        for bit, pattern in enumerate(self.patterns.values(), start=len(self.lexicons)):
            vote_masks |= (
                pc.match_substring_regex(texts, pattern).cast(pa.int64()).to_numpy()
                << bit
            )
        return vote_masks


def terms_to_lexicons(terms: Sequence[str], prefix: str) -> dict[str, str]:
    """Group learned terms into one lexicon of whole words and one per stem length."""
    names = {None: f"{prefix}_words"} | {
        length: f"{prefix}_stems_{length}" for length in STEM_LENGTHS
    }
    return {
        name: " ".join(term for term in terms if stem_length(term) == length)
        for length, name in names.items()
    }
