"""Split a web page into the leaf blocks of its DOM and compute the features the extractor uses to classify them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by their effect on text: those that form a block, break a line, or contain no readable text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset(("body", "br", "hr"))
_SKIPPED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
)
# Open elements that each start tag implicitly closes when their end tags are omitted. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_WRAPPER_TAGS = frozenset(
    ("article", "aside", "div", "footer", "form", "header", "main", "nav", "section")
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""\shidden(?:\s*=|\s*$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
_NAME_STEM_LENGTH = 6
_TAG_FEATURES = frozenset(f"in:{tag}" for tag in _BLOCK_TAGS)
_LANDMARK_TAGS = ("article", "main")
_LANDMARK_FEATURES = frozenset(f"in:{tag}" for tag in _LANDMARK_TAGS)
# On elements enclosing the article, these describe the whole page, e.g. a "has-sidebar" class or a page-wide form.
_FRAME_FEATURE_PREFIXES = ("name:", "in:form")


@dataclass(slots=True)
class _Element:
    """A block-level element. `own` holds its tag and name features; `traits` also includes those of its ancestors.

    `parent`, `wrapper` and `landmark` are element indices, with the body at index 0. The last two refer to the nearest
    matching ancestor-or-self.
    """

    tag: str
    own: list[str]
    number: int = 0
    parent: int = 0
    wrapper: int = 0
    landmark: int = 0
    traits: frozenset[str] = frozenset()

    def child(self, tag: str, own_features: list[str], index: int) -> _Element:
        wrapper = index if tag in _WRAPPER_TAGS else self.wrapper
        return _Element(
            tag,
            own_features,
            index,
            self.number,
            wrapper,
            index if tag in _LANDMARK_TAGS else self.landmark,
        )


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `continues` is true if the previous block has the same wrapper and names."""

    text: str
    features: list[str]
    continues: bool


def page_blocks(
    html: str | None, vocabulary: Container[str] | None = None
) -> list[Block]:
    """Return a page's non-empty text blocks in document order. Malformed HTML is parsed on a best-effort basis.

    If a model's feature `vocabulary` is given, features outside it are not propagated to descendants.
    """
    elements, leaves = _parse(html or "")
    prose_chars = Counter()
    for text, link_chars, element in leaves:
        prose_chars[element.wrapper] += max(len(text) - link_chars, 0)
    max_prose_chars = max(prose_chars.values(), default=0)
    headlines = [element for *_, element in leaves if element.tag == "h1"]
    _propagate_features(
        elements, _find_frames(elements, headlines, prose_chars), vocabulary
    )
    # Being outside a landmark is a stronger signal if it contains a headline, since user comments also use <article>.
    landmarks = {
        (feature, element.tag == "h1")
        for *_, element in leaves
        for feature in _LANDMARK_FEATURES & element.traits
    }

    blocks, previous_context = [], None
    headline_wrappers = {element.wrapper for element in headlines}
    lead_landmark = next(
        (element.landmark for element in headlines if element.landmark), None
    )
    headline_state = "ahead" if headline_wrappers else "none"
    for text, link_chars, element in leaves:
        headline_state = "passed" if element.tag == "h1" else headline_state
        features = [
            "bias",
            f"tag:{element.tag}",
            f"length:{min(len(text).bit_length() // 2, 4)}",
            f"links:{min(-(-3 * link_chars // len(text)), 3)}",
            f"sentence:{text[-1] in '.!?'}",
            f"headline:{headline_state}",
            f"with_headline:{element.wrapper in headline_wrappers}",
            f"wrapper_prose:{3 * prose_chars[element.wrapper] // max(max_prose_chars, 1)}",
            *(
                f"not_{feature}:{has_headline}"
                for feature, has_headline in sorted(landmarks)
                if feature not in element.traits
            ),
            *sorted(element.traits),
        ]
        if element.landmark == lead_landmark:
            features.append("in_lead_landmark")
        if "©" in text:
            features.append("copyright")
        context = element.wrapper, element.traits - _TAG_FEATURES
        blocks.append(Block(text, features, context == previous_context))
        previous_context = context
    return blocks


def _find_frames(
    elements: list[_Element], headlines: list[_Element], prose_chars: Counter
) -> set[int]:
    """Return the indices of elements that enclose all headlines and their landmarks.

    If no headline has a landmark, the elements must also enclose the wrapper with the most non-link text.
    """
    if not headlines:
        return set()
    targets = {headline.landmark or headline.number for headline in headlines}
    if not any(headline.landmark for headline in headlines):
        targets.add(elements[max(prose_chars, key=prose_chars.get)].parent)
    subtree_counts = Counter(targets)
    for element in elements[max(targets) : 0 : -1]:
        subtree_counts[element.parent] += subtree_counts[element.number]
    return {index for index, count in subtree_counts.items() if count == len(targets)}


def _propagate_features(
    elements: list[_Element], frames: set[int], vocabulary: Container[str] | None
) -> None:
    for element in elements[1:]:
        own_features, inherited = element.own, elements[element.parent].traits
        if element.number in frames:
            own_features = [
                (
                    f"frame_{feature}"
                    if feature.startswith(_FRAME_FEATURE_PREFIXES)
                    else feature
                )
                for feature in own_features
            ]
        new_features = [
            feature
            for feature in own_features
            if feature not in inherited
            and (vocabulary is None or feature in vocabulary)
        ]
        element.traits = inherited.union(new_features) if new_features else inherited


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield `(preceding text, slash, name, attributes)` per tag, ending with a synthetic `br`. Comments have no name."""
    position = 0
    while markup := _MARKUP.search(html, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], slash, tag, attributes
        position = markup.end()
        if tag in _END_TAG_PATTERNS and not slash and not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(html, position).end()
    yield html[position:], "", "br", ""


def _parse(html: str) -> tuple[list[_Element], list[tuple[str, int, _Element]]]:
    """Return the block-level elements in document order, and `(text, link character count, element)` per text block."""
    elements, leaves = [_Element("body", [])], []
    stack, open_tags = elements.copy(), Counter()
    fragments, link_chars, in_link = [], 0, False
    for raw_text, slash, tag, attributes in _tokenize_html(html):
        if raw_text:
            fragments.append(_decode_entities(raw_text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        if tag == "a":
            in_link = not slash
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            continue
        if text := " ".join("".join(fragments).split()):
            leaves.append((text, link_chars, stack[-1]))
        fragments, link_chars = [], 0

        if slash:
            depth = open_tags[tag]
            while depth and open_tags[tag] == depth:
                open_tags[stack.pop().tag] -= 1
            in_link = False
        elif tag in _BLOCK_TAGS:
            while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                open_tags[stack.pop().tag] -= 1
            elements.append(
                stack[-1].child(
                    tag,
                    _element_features(tag, attributes, nested=open_tags[tag] > 0),
                    len(elements),
                )
            )
            stack.append(elements[-1])
            open_tags[tag] += 1
    return elements, leaves


def _decode_entities(raw_text: str) -> str:
    if "&#" in raw_text:
        # Python rejects very long integer strings, and no valid code point has more than eight digits anyway.
        raw_text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text)
    return unescape(raw_text)


def _element_features(tag: str, attributes: str, nested: bool) -> list[str]:
    features = ["in:nested_article" if nested and tag == "article" else f"in:{tag}"]
    if attributes:
        words = _NAME_WORD.findall(" ".join(_NAME_ATTRIBUTES.findall(attributes)))
        features += [
            f"name:{word.lower()[:_NAME_STEM_LENGTH].removesuffix('s')}"
            for word in words
        ]
        if _HIDDEN.search(attributes):
            features.append("hidden")
    return features
