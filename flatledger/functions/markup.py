"""Parse an HTML page into elements and text nodes. Runs inside Spark tasks, which have no built-in HTML parser.

The parser follows the HTML standard where real pages depend on it: comments, raw text, templates, entities, void
elements, omitted and stray end tags, unclosed formatting elements, and truncated pages. It never reparents nodes,
so stray text stays inside its table (no foster parenting), and a formatting element whose end tag falls inside a
nested block remains a single element.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape
from html.entities import html5
from operator import attrgetter, length_hint
from sys import intern

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Element categories that share parsing rules in the HTML standard.
_DOCUMENT_TAGS = {"html", "head", "body"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FOREIGN_TAGS = {"svg", "math"}
_ESCAPABLE_RAW_TEXT_TAGS = {"title", "textarea"}
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
# Upper bound on the number of formatting elements a typical page leaves open at once.
_USUAL_FORMATTING = 16
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_CLOSING_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_CELL_TAGS = {"td", "th", "caption"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_PART_TAGS = _CELL_TAGS | _ROW_GROUP_TAGS | {"tr"}
_SCOPE_TAGS = _CELL_TAGS | {"table", "template", "object"}
_BLOCK_TAGS = (
    _PARAGRAPH_CLOSING_TAGS
    | _TABLE_PART_TAGS
    | _SCOPE_TAGS
    | {"button", "noscript", "select"}
)
_ITEM_SCOPE = _BLOCK_TAGS - {"address", "div", "p"}
_PARAGRAPH_SCOPE = _SCOPE_TAGS | {"button"}

# Start tag -> pairs of (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": [({"li"}, _ITEM_SCOPE)],
    "button": [({"button"}, _SCOPE_TAGS)],
    "option": [({"option"}, _BLOCK_TAGS)],
    "tr": [(_CELL_TAGS, {"table"}), ({"tr"}, {"table"})],
    **dict.fromkeys(["dt", "dd"], [({"dt", "dd"}, _ITEM_SCOPE)]),
    **dict.fromkeys(_CELL_TAGS, [(_CELL_TAGS, {"table"})]),
    **dict.fromkeys(
        _ROW_GROUP_TAGS,
        [(_CELL_TAGS, {"table"}), ({"tr"}, {"table"}), (_ROW_GROUP_TAGS, {"table"})],
    ),
}
# End tag -> scope boundary tags that stop the search for its open element.
_END_TAG_SCOPES = {
    **dict.fromkeys(_BLOCK_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(_TABLE_PART_TAGS | {"table"}, {"table"}),
    "li": _SCOPE_TAGS | {"ol", "ul"},
    "p": _PARAGRAPH_SCOPE,
    "template": (),
}
_START_KEY = attrgetter("start")
_MAX_CACHED_TAGS = 4096

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TEXT = re.compile(r"(?:[^<]++|<(?![a-z!?]|/.))*+", _FLAGS)
_MARKUP = re.compile(
    rf"""
    (?: <(/?[a-z][^\s/>]*+{_ATTRIBUTES}>)                                 # start or end tag
      | <!--(?:-?>|.*?(?:--!?>|\Z))                                       # comment
      | </?[a-z].*                                                        # tag that is cut off
      | <(?=[!?]|/.)[^>]*+>?                                              # doctype and the like
    )?+""",
    _FLAGS,
)
_MARKUP_THEN_TEXT = re.compile(f"{_MARKUP.pattern}({_TEXT.pattern})", _FLAGS)
# Inside a comment in a script, a nested script start tag consumes the next script end tag (double-escaped state).
_IN_COMMENT = r"(?!-->|</script[\s/>])."
_SCRIPT_COMMENT = (
    rf"<!(?=--)(?:<script[\s/>](?:{_IN_COMMENT})*+(?:</script[\s/>])?|{_IN_COMMENT})*+"
)
_SCRIPT = rf"(?:[^<]++|{_SCRIPT_COMMENT}|<(?!/script[\s/>]))*+"
# Raw text tag -> pattern matching the element's content and end tag.
_RAW_TEXT = {
    tag: re.compile(
        rf"({_SCRIPT if tag == 'script' else '.*?'})(?:</{tag}(?=[\s/>]){_ATTRIBUTES}>?|\Z)",
        _FLAGS,
    )
    for tag in [
        "script",
        "style",
        "iframe",
        "noembed",
        "noframes",
        "xmp",
        *_ESCAPABLE_RAW_TEXT_TAGS,
    ]
}
VERBATIM_TAGS = _RAW_TEXT.keys() - _ESCAPABLE_RAW_TEXT_TAGS
# Tags that need special handling and, for other start tags, the open tags they may implicitly close.
_SPECIAL_TAGS = {
    *_DOCUMENT_TAGS,
    *_VOID_TAGS,
    *_RAW_TEXT,
    *_TABLE_PART_TAGS,
    "template",
}
_CONFLICTING_TAGS = {
    tag: (
        *(
            other
            for closed_tags, _ in _IMPLIED_END_TAGS.get(tag, ())
            for other in closed_tags
        ),
        *(["p"] if tag in _PARAGRAPH_CLOSING_TAGS else ()),
        *(_HEADING_TAGS if tag in _HEADING_TAGS else ()),
    )
    for tag in [*_IMPLIED_END_TAGS, *_PARAGRAPH_CLOSING_TAGS]
} | {"a": ("a",)}
_TAG = re.compile(r"(/?)([^\s/>]+)(.*)", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ENTITY = re.compile(r"&(\#\w+;?|[a-z0-9]+[;=]?)", _FLAGS)
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# The effect of a tag after it has closed zero or more of the innermost open elements; see `apply_markup`.
OPENS, IS_EMPTY, PARTS_TEXT, IS_IGNORED, TANGLES = range(5)


class Element:
    """An HTML element. Its descendants are the slice `nodes[start:end]` of its page."""

    __slots__ = ("tag", "attributes", "parent", "start", "end")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: "Element | None", start: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = self.end = start


class _StyleText(str):
    """A text node holding the content of a `style` element."""


class Page:
    """A parsed page, stored as a flat list of `nodes` in document order.

    A node is an element, a string, or None where a comment or end tag separates text nodes.

    `tag_cache` shares parsed tags between pages from the same site. `selector_overrides` maps a selector to its
    replacement on this page. `is_sought` is a predicate that checks whether any selector matches an element.
    """

    def __init__(
        self,
        html: str,
        tag_cache: dict | None = None,
        selector_overrides: dict | None = None,
        is_sought=bool,
    ):
        self.document = Element("", {}, None, 0)
        self.nodes = []
        self.stand_ins = selector_overrides or {}
        # Open elements are also indexed by tag, so lookups never scan the stack, regardless of nesting depth.
        self._open = [self.document]
        self._open_by_tag = defaultdict(list)
        self._to_reopen = []
        self._next_siblings = {}
        self._is_sought = is_sought
        self._push("html", {})
        self._read(
            html.replace("\r\n", "\n").replace("\r", "\n"),
            {} if tag_cache is None else tag_cache,
        )
        while len(self._open) > 1:
            self._pop()
        self._elements = [node for node in self.nodes if type(node) is Element]

    def inside(self, scope: Element) -> list[Element]:
        """Return the descendant elements of `scope` in document order."""
        if scope is self.document:
            return self._elements
        return [
            node
            for node in self.nodes[scope.start : scope.end]
            if type(node) is Element
        ]

    def text(self, element: Element, with_style: bool) -> str:
        """Strip the element's text nodes and concatenate them without a separator. Script content is excluded."""
        content = self.nodes[element.start : element.end]
        if len(content) == 1 and type(content[0]) is str:
            return content[0].strip(WHITE_SPACE)
        text_types = (str, _StyleText) if with_style else (str,)
        return "".join(
            [node.strip(WHITE_SPACE) for node in content if type(node) in text_types]
        )

    def next_sibling(self, element: Element, tag: str | None) -> Element | None:
        """Return the first following sibling element with this tag (any tag if None).

        Results for all elements are computed in a single pass and cached per tag.
        """
        if tag not in self._next_siblings:
            next_by_element = self._next_siblings.setdefault(tag, {})
            next_by_parent = {}
            for other in reversed(self._elements):
                next_by_element[other] = next_by_parent.get(other.parent)
                if tag in (None, other.tag):
                    next_by_parent[other.parent] = other
        return self._next_siblings[tag][element]

    def try_tag(
        self, token: tuple, open_tags: tuple[str, ...]
    ) -> tuple[tuple[str, ...], int]:
        """Compute the `apply_markup` result by opening `open_tags` at the end of this page and applying the token."""
        for tag in open_tags:
            self._push(tag, {})
        open_before = self._open.copy()
        n_nodes = len(self.nodes)
        self._take_tag(*token)
        new_elements = [node for node in self.nodes[n_nodes:] if type(node) is Element]
        still_open = [element for element in self._open if element not in new_elements]
        if (
            self._to_reopen
            or len(new_elements) > 1
            or still_open != open_before[: len(still_open)]
        ):
            effect = TANGLES
        elif new_elements:
            effect = OPENS if new_elements[0] is self._open[-1] else IS_EMPTY
        else:
            effect = PARTS_TEXT if len(self.nodes) > n_nodes else IS_IGNORED
        return tuple(element.tag for element in self._open[1:]), effect

    def _read(self, html: str, tag_cache: dict) -> None:
        """Parse the page by splitting it into chunks at every `<`.

        Most chunks are a cached tag that opens or closes a single element, followed by text. These take an inline
        fast path. Anything else is parsed from the original HTML and may span several chunks.
        """
        nodes = self.nodes
        stack = self._open
        open_by_tag = self._open_by_tag
        chunks = html.split("<")
        chunk_iter = iter(chunks)
        prev_index = 0
        start = -1
        self._add_text(decode(next(chunk_iter)))
        for chunk in chunk_iter:
            token = tag_cache.get(chunk) or _parse_tag_with_text(chunk, tag_cache)
            if token and not self._to_reopen:
                is_end, tag, attributes, conflicting_tags, _, text = token
                if conflicting_tags is None:
                    pass
                elif is_end:
                    if tag == stack[-1].tag:
                        open_by_tag[tag].pop()
                        stack.pop().end = len(nodes)
                        nodes.append(None)
                        if text:
                            nodes.append(text)
                        continue
                else:
                    for conflicting_tag in conflicting_tags:
                        if open_by_tag.get(conflicting_tag):
                            break
                    else:
                        element = Element(tag, attributes, stack[-1], len(nodes) + 1)
                        nodes.append(element)
                        stack.append(element)
                        open_by_tag[tag].append(element)
                        if text:
                            nodes.append(text)
                        continue
            if token and token[1] not in _RAW_TEXT:
                self._take_tag(*token)
                continue
            index = len(chunks) - length_hint(chunk_iter) - 1
            start += sum(map(len, chunks[prev_index:index])) + index - prev_index
            prev_index = index
            for _ in range(
                html.count("<", start + 1, self._read_markup(html, start, tag_cache))
            ):
                next(chunk_iter)

    def _read_markup(self, html: str, start: int, tag_cache: dict) -> int:
        """Parse the markup beginning with the `<` at `start` and the text after it. Return the end offset."""
        match = _MARKUP_THEN_TEXT.match(html, start)
        source, text = match.groups()
        if source:
            token = tag_cache.get(source) or tag_cache.setdefault(
                source, _parse_tag(source)
            )
            is_end, tag, attributes, _, is_self_closing, _ = token
            if (
                tag in _RAW_TEXT
                and not is_end
                and not (is_self_closing and self._innermost(_FOREIGN_TAGS))
            ):
                raw_text_match = _RAW_TEXT[tag].match(html, match.start(2))
                self._add_raw(tag, attributes, raw_text_match[1])
                match = _TEXT.match(html, raw_text_match.end())
                text = match[0]
            else:
                self._take_tag(*token)
        elif match.start(2) > start:
            self.nodes.append(None)
        self._add_text(decode(text))
        return match.end()

    def _add_text(self, text: str) -> None:
        if text:
            if self._to_reopen:
                self._reopen_formatting()
            self.nodes.append(
                self.nodes.pop() + text if type(self.nodes[-1]) is str else text
            )

    def _take_tag(
        self,
        is_end: bool,
        tag: str,
        attributes: dict,
        _conflicting_tags,
        is_self_closing: bool,
        text: str,
    ) -> None:
        """Apply a tag that does not open a raw text element, then append its trailing text."""
        if tag in _DOCUMENT_TAGS:
            if not is_end:
                self._start_frame(tag, attributes)
        elif is_end:
            if tag == self._open[-1].tag and not self._to_reopen:
                self._pop()
            else:
                self._end(tag)
        elif is_self_closing and (
            tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS)
        ):
            self._start(tag, attributes, is_empty=True)
        else:
            self._start(tag, attributes, tag in _VOID_TAGS)
        if text:
            self._add_text(text)

    def _start(self, tag: str, attributes: dict[str, str], is_empty: bool) -> None:
        if tag in _IMPLIED_END_TAGS:
            if tag in _TABLE_PART_TAGS and not self._open_by_tag["table"]:
                return
            for closed_tags, boundary_tags in _IMPLIED_END_TAGS[tag]:
                self._close(closed_tags, boundary_tags)
        if tag in _PARAGRAPH_CLOSING_TAGS:
            if self._open_by_tag["p"]:
                self._close(("p",), _PARAGRAPH_SCOPE)
            if tag in _HEADING_TAGS and self._open[-1].tag in _HEADING_TAGS:
                self._pop()
        else:
            if tag == "a":
                self._end_formatting("a")
            if self._to_reopen:
                self._reopen_formatting()
        if is_empty:
            self.nodes.append(
                Element(tag, attributes, self._open[-1], len(self.nodes) + 1)
            )
        else:
            self._push(tag, attributes)

    def _end(self, tag: str) -> None:
        if tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif not self._close(
            _HEADING_TAGS if tag in _HEADING_TAGS else (tag,),
            _END_TAG_SCOPES.get(tag, _BLOCK_TAGS),
        ):
            if tag in ("p", "br"):
                self._add_raw(tag, {}, "")

    def _start_frame(self, tag: str, attributes: dict[str, str]) -> None:
        """Handle an `html`, `head` or `body` start tag.

        A repeated `html` or `body` tag only adds missing attributes. Content before the body is attached to `html`.
        """
        if element := self._innermost((tag,)):
            element.attributes = attributes | element.attributes
        elif tag == "body" and self._open[-1].tag == "html":
            self._push(tag, attributes)

    def _add_raw(self, tag: str, attributes: dict[str, str], text: str) -> None:
        self._push(tag, attributes)
        if tag != "script":
            self.nodes.append(
                _StyleText(text)
                if tag == "style"
                else decode(text) if tag in _ESCAPABLE_RAW_TEXT_TAGS else text
            )
        self._pop()

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, self._open[-1], len(self.nodes) + 1)
        self.nodes.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def _pop(self, depth: int = -1) -> Element:
        """Close the element at `depth`, which must be the innermost with its tag. Template content is discarded."""
        element = self._open.pop(depth)
        self._open_by_tag[element.tag].pop()
        if element.tag == "template":
            del self.nodes[element.start :]
        element.end = len(self.nodes)
        self.nodes.append(None)
        return element

    def _innermost(self, tags) -> Element | None:
        innermost = None
        for tag in tags:
            if (candidates := self._open_by_tag.get(tag)) and (
                not innermost or candidates[-1].start > innermost.start
            ):
                innermost = candidates[-1]
        return innermost

    def _is_shielded(self, element: Element, boundary_tags) -> bool:
        return (
            element is not self._open[-1]
            and (self._innermost(boundary_tags) or element).start > element.start
        )

    def _close(self, tags, boundary_tags) -> bool:
        """Close the innermost open element in `tags` and its descendants, unless a scope boundary blocks it."""
        element = self._innermost(tags)
        if not element or self._is_shielded(element, boundary_tags):
            return False
        closed = [self._pop()]
        while closed[-1] is not element:
            closed.append(self._pop())
        unclosed_formatting = [
            inner for inner in reversed(closed[:-1]) if inner.tag in _FORMATTING_TAGS
        ]
        resets_formatting = any(
            inner.tag in _CELL_TAGS or inner.tag == "template" for inner in closed
        )
        self._to_reopen = (
            [] if resets_formatting else unclosed_formatting + self._to_reopen
        )
        return True

    def _end_formatting(self, tag: str) -> None:
        pending = [element for element in self._to_reopen if element.tag == tag]
        open_elements = self._open_by_tag[tag]
        if pending:
            self._to_reopen.remove(pending[-1])
        elif (
            open_elements
            and not self._close((tag,), _BLOCK_TAGS)
            and not self._is_shielded(open_elements[-1], _SCOPE_TAGS)
        ):
            self._pop(bisect_left(self._open, open_elements[-1].start, key=_START_KEY))

    def _reopen_formatting(self) -> None:
        """Reopen implicitly closed formatting elements, at most three per combination of tag and attributes.

        When more than `_USUAL_FORMATTING` are pending, elements that match no selector are grouped by tag alone.
        Otherwise, a page that leaves a different element open in each paragraph would produce a quadratic number
        of elements.
        """
        counts = defaultdict(int)
        is_within_limit = len(self._to_reopen) <= _USUAL_FORMATTING
        for element in self._to_reopen:
            key = element.tag, (
                is_within_limit or self._is_sought(element)
            ) and frozenset(element.attributes.items())
            counts[key] += 1
            if counts[key] <= 3:
                self._push(element.tag, element.attributes)
        self._to_reopen = []


def split_markup(source: str) -> tuple | None:
    """Parse markup, including its leading `<`, into a token in the `_parse_tag` format.

    Comments and other non-tag markup get an empty name. Returns None unless `source` is exactly one complete token.
    """
    match = _MARKUP_THEN_TEXT.match(f"{source} ")
    if match.start(2) != len(source):
        return None
    return _parse_tag(match[1]) if match[1] else (False, "", {}, None, False, "")


def find_markup_end(html: str, start: int, page_end: int) -> int:
    """Return the end offset of the markup beginning with the `<` at `start`, or `start` if the `<` is literal text."""
    return _MARKUP.match(html, start, page_end).end()


def opens_raw_text(token: tuple) -> bool:
    return token[1] in _RAW_TEXT and not token[0]


def find_raw_text_end(tag: str, html: str, start: int, page_end: int) -> int:
    return _RAW_TEXT[tag].match(html, start, page_end).end(1)


def apply_markup(
    token: tuple, open_tags: tuple[str, ...]
) -> tuple[tuple[str, ...], int]:
    """Apply a `split_markup` token to a stack of open tags, returning the new stack and the token's effect.

    The effect is `TANGLES` if the token modifies an earlier element, hides or reopens elements, or closes an element
    before its descendants.
    """
    is_end, tag, _, conflicting_tags, is_self_closing, _ = token
    if not tag:
        return open_tags, PARTS_TEXT
    if not is_end and (tag == "template" or tag == "body" and tag in open_tags):
        return open_tags, TANGLES
    if opens_raw_text(token):
        return (*open_tags, tag), TANGLES if is_self_closing else OPENS
    if conflicting_tags is not None and is_end and tag == open_tags[-1]:
        return open_tags[:-1], PARTS_TEXT
    if (
        conflicting_tags is not None
        and not is_end
        and not any(other in open_tags for other in conflicting_tags)
    ):
        return (*open_tags, tag), OPENS
    return Page("").try_tag(token, open_tags)


def decode(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are truncated first, as Python refuses to convert them."""
    if "&" not in text:
        return text
    return unescape(_LONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text)


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute value, leaving URL query parameters such as `&copy=1` and `&region` intact."""
    return decode(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]


def _attributes(source: str) -> dict[str, str]:
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(),
            _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value,
        )
    return attributes


def _parse_tag(source: str) -> tuple:
    """Parse a tag without its `<` into a token: (is_end, tag, attributes, conflicting_tags, is_self_closing, text).

    `conflicting_tags` lists the open tags it may implicitly close, or is None if the tag needs special handling.
    `text` is always empty.
    """
    slash, name, attributes = _TAG.match(source[:-1]).groups()
    tag = intern(name.lower())
    is_self_closing = source.endswith("/>")
    conflicting_tags = (
        None
        if tag in _SPECIAL_TAGS or is_self_closing
        else _CONFLICTING_TAGS.get(tag, ())
    )
    return (
        bool(slash),
        tag,
        _attributes(attributes),
        conflicting_tags,
        is_self_closing,
        "",
    )


def _parse_tag_with_text(chunk: str, tag_cache: dict) -> tuple | None:
    """Return the `_parse_tag` token for a chunk with its decoded trailing text, or None if its tag is not cached."""
    end = chunk.find(">") + 1
    if token := tag_cache.get(chunk[:end]):
        is_end, tag, attributes, conflicting_tags, is_self_closing, _ = token
        if len(tag_cache) > _MAX_CACHED_TAGS:
            tag_cache.clear()
        text = decode(chunk[end:]) if "&" in chunk else chunk[end:]
        token = tag_cache[chunk] = (
            is_end,
            tag,
            attributes,
            conflicting_tags,
            is_self_closing,
            text,
        )
    return token
