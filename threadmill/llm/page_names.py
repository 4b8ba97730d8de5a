"""Heuristics for classifying page elements by their tags, ids, classes and roles."""

from __future__ import annotations

import re

# Elements that are boilerplate by definition.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav select".split())

# Keywords in ids, classes and roles that indicate reader comments, other boilerplate, or only a
# container's layout or position.
_COMMENT_WORDS = frozenset("comment commentlist comments replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs byline complementary consent contentinfo cookie cookies copyright footer header "
    "hidden masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related share sidebar social sponsor sponsored sponsors subscribe widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry inline inner "
    "item left links list main page post posts right section site slot text top unit wrap "
    "wrapper".split()
)

ARTICLE_NAME = re.compile(r"article|body|content|entry|post|story|text")
AUTHOR_NAME = re.compile(r"author|avatar|user")
STEP_NAME = re.compile(r"step|how|instruction|recipe|faq|question")
COMMENTS_HEADING = re.compile(
    r"(?i)\b(?:1 comment|comments|commentaires|comentarios|kommentare|replies|responses|readers)\b"
)


def credit(names: str, is_prose: bool) -> float:
    """Return an element's score multiplier, which is below 1 if its ``names`` suggest boilerplate.

    A boilerplate name made only of known keywords, such as ``related-posts``, is unambiguous. One
    with other words, such as ``related-work``, may be a topic and has no penalty if ``is_prose``.
    """
    multiplier = 1.0
    for words in (set(re.findall("[a-z]+", name)) for name in names.split()):
        if words.isdisjoint(_BOILERPLATE_WORDS):
            continue
        if words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS:
            # Comments are the only boilerplate that can have more variable prose than the article.
            multiplier = min(
                multiplier, 0.3 if words.isdisjoint(_COMMENT_WORDS) else 0.05
            )
        elif not is_prose:
            multiplier = min(multiplier, 0.5)
    return multiplier
