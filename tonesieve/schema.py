"""Schema definitions for annotated comments and the three labels derived from them."""

from dataclasses import dataclass

# Fraction of annotators who flagged each toxicity type.
TYPE_SCORES = ("severe_toxicity", "obscene", "identity_attack", "insult", "threat")

# Fraction of annotators who marked each identity as mentioned.
IDENTITY_SCORES = (
    "asian",
    "atheist",
    "bisexual",
    "black",
    "buddhist",
    "christian",
    "female",
    "heterosexual",
    "hindu",
    "homosexual_gay_or_lesbian",
    "intellectual_or_learning_disability",
    "jewish",
    "latino",
    "male",
    "muslim",
    "other_disability",
    "other_gender",
    "other_race_or_ethnicity",
    "other_religion",
    "other_sexual_orientation",
    "physical_disability",
    "psychiatric_or_mental_illness",
    "transgender",
    "white",
)

# Identity scores used to derive the topic label.
TOPIC_SCORES = (
    "asian",
    "atheist",
    "bisexual",
    "black",
    "buddhist",
    "christian",
    "female",
    "jewish",
    "latino",
    "male",
    "muslim",
    "transgender",
    "white",
)

# Comment metadata that no label depends on.
METADATA_COLUMNS = (
    "created_date",
    "publication_id",
    "parent_id",
    "article_id",
    "rating",
    "funny",
    "wow",
    "sad",
    "likes",
    "disagree",
    "sexual_explicit",
    "identity_annotator_count",
    "toxicity_annotator_count",
)

COMMENT_COLUMNS = (
    "id",
    "target",
    "comment_text",
    *TYPE_SCORES,
    *IDENTITY_SCORES,
    *METADATA_COLUMNS,
)
SCORE_COLUMNS = ("target", *TYPE_SCORES, *TOPIC_SCORES)
OTHER_IDENTITY_SCORES = tuple(
    name for name in IDENTITY_SCORES if name not in TOPIC_SCORES
)

# Read every column as a string: with schema inference, one malformed value would change the column type.
COMMENT_SCHEMA = ", ".join(f"{name} string" for name in COMMENT_COLUMNS)

NOT_APPLICABLE = "NotApplicable"


@dataclass(frozen=True)
class LabelKind:
    """One of the three labels a model can predict, with its column, classes and source score columns."""

    name: str
    column: str
    classes: tuple[str, ...]
    scores: tuple[str, ...]


TARGET = LabelKind("target", "target", ("0", "1"), ("target",))
TYPE = LabelKind("type", "toxicity_type", (*TYPE_SCORES, NOT_APPLICABLE), TYPE_SCORES)
TOPIC = LabelKind(
    "topic", "toxicity_topic", (*TOPIC_SCORES, NOT_APPLICABLE), TOPIC_SCORES
)
LABEL_KINDS = (TARGET, TYPE, TOPIC)

LABEL_COLUMNS = tuple(kind.column for kind in LABEL_KINDS)
LABELLED_COLUMNS = ("id", "target", "comment_text", "toxicity_type", "toxicity_topic")
LABELLED_SCHEMA = "id string, target int, comment_text string, toxicity_type string, toxicity_topic string"
