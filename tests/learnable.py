"""A small synthetic training set whose text is a noisy predictor of its labels."""

import random

from tests import awkward
from tests.support import make_comment

_FILLER_WORDS = ["the", "and", "of", *(f"word{i}" for i in range(150))]


def make_training_comments(count: int = 900) -> list[dict]:
    """Generate comments with words that predict their three labels, followed by edge cases with rare classes."""
    rng = random.Random(11)
    rows = []
    for i in range(count):
        is_toxic = rng.random() < 0.3
        toxicity_type = (
            rng.choice(["insult", "insult", "obscene"]) if is_toxic else "threat"
        )
        identity = rng.choice(["white", "white", "white", "female", "atheist"])
        cues = [f"tone{is_toxic:d}", f"cue-{toxicity_type}", f"cue-{identity}"]
        words = rng.choices(_FILLER_WORDS, k=rng.randrange(3, 15))
        words += [f"{cue}-{rng.randrange(4)}" for cue in cues * 2 if rng.random() < 0.7]
        rng.shuffle(words)
        scores = {toxicity_type: "0.6", identity: "0.8"}
        rows.append(
            make_comment(
                str(1000 + i), "0.8" if is_toxic else "0.1", " ".join(words), **scores
            )
        )
    return rows + awkward.make_annotated_comments(40, seed=12)


def make_single_class_comments(target: str) -> list[dict]:
    """Generate comments that all have the same three labels."""
    return [make_comment(str(i), target, f"word{i % 5} word{i % 7}") for i in range(60)]
