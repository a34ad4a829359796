"""Column -> Column scalar functions: text, labels, scores and times."""

from ordscale.functions.labels import canonical_label
from ordscale.functions.scores import (
    argmax_index,
    clamp_label,
    clip_score,
    cumulative_score,
    cumulative_targets,
    cumulative_vote,
    expected_label,
    label_by_thresholds,
    monotone_probs,
    normalize_probs,
    round_to_label,
)
from ordscale.functions.text import (
    decode_entities,
    decode_text,
    mask_handles,
    mask_links,
    normalize_text,
    squeeze_whitespace,
    unescape_slashes,
)
from ordscale.functions.times import month_start, parse_collected_at

__all__ = [
    "argmax_index",
    "canonical_label",
    "clamp_label",
    "clip_score",
    "cumulative_score",
    "cumulative_targets",
    "cumulative_vote",
    "decode_text",
    "expected_label",
    "label_by_thresholds",
    "monotone_probs",
    "month_start",
    "normalize_probs",
    "normalize_text",
    "round_to_label",
    "unescape_slashes",
]
