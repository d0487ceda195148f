"""Columnar HTML parsing of one Arrow batch, which avoids creating a Python object per tag or text node.

All pages are tokenized into a single sequence. A token is a piece of markup (tag, comment, etc.) plus the text that
follows it, and an element is identified by the index of its opening token. `markup` determines which elements a tag
closes. A page that needs further error recovery is flagged in `tangled` and must be parsed with `Page` instead.

Nearly every link tag is unique to its page, so attributes are parsed lazily, only where a field may need them.
"""

from collections.abc import Callable, Container

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatledger.functions.markup import (
    IS_EMPTY,
    IS_IGNORED,
    OPENS,
    TANGLES,
    VERBATIM_TAGS,
    WHITE_SPACE,
    decode,
    apply_markup,
    find_markup_end,
    opens_raw_text,
    find_raw_text_end,
    split_markup,
)

# Limits on the memory used by parser states. A page that would exceed either one is flagged as `tangled`.
MAX_DEPTH = 100
MOST_NESTINGS = 50_000

# Pages are parsed in lockstep while enough of them have tokens left, provided the transition table is not too wide.
FEWEST_ABREAST = 48
MOST_KINDS_ABREAST = 512

# Every page starts with two synthetic tokens. These values are both their codes and their parser state IDs.
_DOCUMENT, _ROOT = range(2)
_EMPTY_STRING = pa.scalar("", pa.large_string())
_TAG_END = pa.scalar(">", pa.large_string())
# Matches a complete start tag whose attributes do not affect nesting.
_PLAIN_TAG = r"""^<[A-Za-z][\w-]*(?: +[\w:-]+(?:="[^"]*"|='[^']*')?)+>$"""


class PageBatch:
    """A parsed batch of non-null UTF-8 pages. `documents` holds the document element of each page."""

    def __init__(self, html: pa.Array):
        data, page_offsets = _concat_pages(html)
        split_offsets, self._codes, self._sources, kinds, tags = _tokens(
            data, page_offsets
        )
        self._pieces = _split_at_offsets(data, split_offsets)
        self._kinds = kinds[self._codes]
        self._names = [tag[1] for tag in tags]
        self._has_entity = _contains(self._sources, "&")
        self._attributes = {}
        self.documents = np.flatnonzero(self._codes == _DOCUMENT)

        depths, self._effects = _compute_nesting(self._kinds, tags)
        is_opening = self._effects == OPENS
        self._elements = np.flatnonzero(is_opening | (self._effects == IS_EMPTY))
        self._levels = depths - is_opening
        self._opened, self._ends = _match_open_close_tokens(
            is_opening, depths, self._levels
        )

        # The synthetic root takes the attributes of the page's own `html` tag.
        is_html_kind = np.array(
            [
                kind > _ROOT and tag[:2] == (False, "html")
                for kind, tag in enumerate(tags)
            ]
        )
        html_tokens = np.flatnonzero(is_html_kind[self._kinds])
        self._codes[self.documents[self._page_of(html_tokens)] + 1] = self._codes[
            html_tokens
        ]
        self.tangled = np.bincount(self._page_of(html_tokens), minlength=len(html)) > 1
        self.tangled[self._page_of(np.flatnonzero(self._effects == TANGLES))] = True

    def first_inside(
        self, scopes: np.ndarray, selectors: list[tuple[str, str, str]]
    ) -> np.ndarray:
        """Return each scope's first descendant that matches any (tag, attribute, value) selector, or -1."""
        matches = np.append(self._matches(scopes, selectors), len(self._codes))
        first_matches = matches[np.searchsorted(matches, scopes, "right")]
        return np.where(first_matches < self._ends[scopes], first_matches, -1)

    def all_inside(
        self, scopes: np.ndarray, selectors: list[tuple[str, str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each scope's descendants that match any selector, as list offsets and values."""
        matches = self._matches(scopes, selectors)
        offsets, indices = _expand_ranges(
            np.searchsorted(matches, scopes, "right"),
            np.searchsorted(matches, self._ends[scopes]),
        )
        return offsets, matches[indices]

    def next_siblings(self, elements: np.ndarray, tag: str | None) -> np.ndarray:
        """Return each element's next sibling with the given tag (any tag if None), or -1."""
        candidates = (
            self._elements
            if tag is None
            else self._elements[self._has_tag(self._elements, (tag,))]
        )
        sort_keys = self._places(
            candidates[np.argsort(self._levels[candidates], kind="stable")]
        )
        keys = self._places(elements)
        n_tokens = len(self._codes)
        siblings = (
            np.append(sort_keys, np.iinfo(np.int64).max)[
                np.searchsorted(sort_keys, keys, "right")
            ]
            - keys
            + elements
        )
        parents = self._opened[
            np.searchsorted(self._places(self._opened), keys - n_tokens) - 1
        ]
        return np.where(siblings < self._ends[parents], siblings, -1)

    def attributes(self, elements: np.ndarray, name: str) -> pa.Array:
        codes, inverse = np.unique(self._codes[elements], return_inverse=True)
        uncached = [code for code in codes.tolist() if code not in self._attributes]
        for code, source in zip(
            uncached, self._sources.take(pa.array(uncached, pa.int64())).to_pylist()
        ):
            is_end, _, attributes, *_ = split_markup(source)
            self._attributes[code] = {} if is_end else attributes
        return pa.array(
            [self._attributes[code].get(name) for code in codes.tolist()], pa.string()
        ).take(inverse)

    def texts(self, elements: np.ndarray, with_style: bool) -> pa.Array:
        """Return the text of each element, equivalent to `Page.text`."""
        offsets, tokens = _expand_ranges(
            elements,
            np.where(self._levels[elements] > 0, self._ends[elements], elements),
        )
        texts, is_opening = (
            self._pieces.take(2 * tokens + 1),
            self._effects[tokens] == OPENS,
        )
        if (
            is_hidden := is_opening
            & self._has_tag(tokens, ("script",) if with_style else ("script", "style"))
        ).any():
            texts = pc.if_else(is_hidden, _EMPTY_STRING, texts)
        is_verbatim = is_opening & self._has_tag(tokens, VERBATIM_TAGS)
        if (is_escaped := _contains(texts, "&") & ~is_verbatim).any():
            decoded = pa.array(
                [decode(text) for text in texts.filter(is_escaped).to_pylist()],
                texts.type,
            )
            texts = pc.replace_with_mask(texts, is_escaped, decoded)
        # Merge the text on both sides of an ignored tag into a single node.
        if (is_ignored := self._effects[tokens] == IS_IGNORED).any():
            node_offsets = np.append(np.flatnonzero(~is_ignored), len(tokens))
            texts, offsets = _concat_by_offsets(node_offsets, texts), np.searchsorted(
                node_offsets, offsets
            )
        return _concat_by_offsets(offsets, pc.utf8_trim(texts, WHITE_SPACE))

    def _matches(
        self, scopes: np.ndarray, selectors: list[tuple[str, str, str]]
    ) -> np.ndarray:
        """Return the elements in any scope that match a selector. Only tags containing the value or an entity can match it."""
        starts = np.sort(scopes)
        ends = np.sort(np.maximum(self._ends[scopes], scopes + 1))
        codes = self._codes[self._elements]
        is_match = np.zeros(len(self._codes), bool)
        for tag, name, value in selectors:
            candidates = self._elements
            if name:
                candidates = candidates[
                    (_contains(self._sources, value) | self._has_entity)[codes]
                ]
            if tag:
                candidates = candidates[self._has_tag(candidates, (tag,))]
            candidates = candidates[
                np.searchsorted(starts, candidates)
                > np.searchsorted(ends, candidates, "right")
            ]
            if name:
                candidates = candidates[
                    pc.indices_nonzero(
                        pc.equal(self.attributes(candidates, name), value)
                    ).to_numpy()
                ]
            is_match[candidates] = True
        return np.flatnonzero(is_match)

    def _has_tag(self, tokens: np.ndarray, tags: Container[str]) -> np.ndarray:
        return np.array([name in tags for name in self._names])[self._kinds[tokens]]

    def _places(self, elements: np.ndarray) -> np.ndarray:
        """Return sort keys that order elements by level, then by position."""
        return self._levels[elements].astype(np.int64) * len(self._codes) + elements

    def _page_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.documents, tokens, "right") - 1


def split_by_size(html: pa.Array, rows: np.ndarray, n_bytes: int) -> list[np.ndarray]:
    """Split the rows into consecutive chunks of about `n_bytes` of HTML, keeping each page whole."""
    chunk_ids = (
        np.cumsum(pc.binary_length(html).take(rows).to_numpy(), dtype=np.int64)
        // n_bytes
    )
    return np.split(rows, np.flatnonzero(np.diff(chunk_ids)) + 1) if len(rows) else []


def _concat_pages(html: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the pages as valid UTF-8 with LF line endings, and return the bytes and page offsets."""
    try:
        pages = html.cast(pa.large_string())
    except pa.ArrowInvalid:
        pages = pa.array(
            [page.decode("utf-8", "replace") for page in html.to_pylist()],
            pa.large_string(),
        )
    _, offsets_buffer, data_buffer = pages.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(pages) + 1, 8 * pages.offset)
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes()
    if b"\r" in data:
        return _concat_pages(
            pc.replace_substring(pc.replace_substring(pages, "\r\n", "\n"), "\r", "\n")
        )
    return data, offsets - offsets[0]


def _tokens(
    data: bytes, page_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, list[tuple]]:
    """Return the alternating markup/text offsets, each token's code, each code's source and kind, and one tag per kind.

    Most markup spans from a `<` to the next `>`. Other markup, and raw text containing a `<`, is parsed token by token.
    """
    byte_values = np.frombuffer(data, np.uint8)
    # `<` and `>` differ by one bit, so a single comparison finds both.
    brackets = np.append(np.flatnonzero(byte_values | 2 == ord(">")), len(data))
    opening = np.flatnonzero(byte_values[brackets[:-1]] == ord("<"))
    starts = brackets[opening]
    synthetic_starts = np.repeat(page_offsets[:-1], 2)
    insert_at = np.searchsorted(starts, synthetic_starts)
    starts = np.append(np.insert(starts, insert_at, synthetic_starts), len(data))
    stops = np.minimum(
        np.insert(brackets[opening + 1] + 1, insert_at, synthetic_starts), starts[1:]
    )

    encoded = (
        _split_at_offsets(data, _interleave(starts, stops))
        .take(np.arange(0, 2 * len(stops), 2))
        .dictionary_encode()
    )
    sources = pa.concat_arrays([pa.repeat(_EMPTY_STRING, 2), encoded.dictionary])
    codes = encoded.indices.to_numpy().astype(np.int64) + 2
    codes[insert_at + np.arange(len(synthetic_starts))] = np.tile(
        [_DOCUMENT, _ROOT], len(page_offsets) - 1
    )

    stripped = _strip_attributes(encoded.dictionary).dictionary_encode()
    tags = [(False, tag, {}, None, False, "") for tag in ("", "html")]
    tags += map(split_markup, stripped.dictionary.to_pylist())
    tag_ids = np.append([_DOCUMENT, _ROOT], stripped.indices.to_numpy() + 2)

    ambiguous = np.array([tag is None for tag in tags])[tag_ids][codes]
    comment = split_markup("<!---->")
    tags = [tag or comment for tag in tags]
    raw_tokens = np.flatnonzero(
        np.array([opens_raw_text(tag) for tag in tags])[tag_ids][codes]
    )
    pairs = zip(
        tag_ids[codes[raw_tokens]].tolist(),
        tag_ids[codes.take(raw_tokens + 1, mode="clip")].tolist(),
    )
    ambiguous[raw_tokens] = [
        tags[next_id][:2] != (True, tags[tag_id][1]) for tag_id, next_id in pairs
    ]
    if not ambiguous.any():
        return _interleave(starts, stops), codes, sources, *_kinds(tag_ids, tags)

    # Latin-1 maps each byte to one character, so the byte offsets remain valid.
    text = data.decode("latin-1")
    is_token = np.ones(len(starts), bool)
    next_token = 0
    ambiguous = np.flatnonzero(ambiguous)
    extra_sources = []
    for token, page_end in zip(
        ambiguous.tolist(),
        page_offsets[
            np.searchsorted(page_offsets, starts[ambiguous], "right")
        ].tolist(),
    ):
        if token < next_token:
            continue
        start = starts[token]
        stop = stops[token] = find_markup_end(text, start, page_end)
        if stop == start:
            is_token[token] = False
            continue
        codes[token] = len(sources) + len(extra_sources)
        extra_sources.append(data[start:stop].decode())
        tags.append(tag := split_markup(extra_sources[-1]) or comment)
        next_token = starts.searchsorted(
            find_raw_text_end(tag[1], text, stop, page_end)
            if opens_raw_text(tag)
            else stop
        )
        is_token[token + 1 : next_token] = False
    sources = pa.concat_arrays([sources, pa.array(extra_sources, sources.type)])
    tag_ids = np.append(tag_ids, np.arange(len(tags) - len(extra_sources), len(tags)))
    return (
        _interleave(starts[is_token], stops[is_token[:-1]]),
        codes[is_token[:-1]],
        sources,
        *_kinds(tag_ids, tags),
    )


def _strip_attributes(sources: pa.Array) -> pa.Array:
    """Remove the attributes from plain start tags, leaving all other markup unchanged."""
    prefixes = pc.list_element(pc.split_pattern(sources, " ", max_splits=1), 0)
    stripped = pc.binary_join_element_wise(prefixes, _TAG_END, _EMPTY_STRING)
    return pc.if_else(pc.match_substring_regex(sources, _PLAIN_TAG), stripped, sources)


def _kinds(tag_ids: np.ndarray, tags: list[tuple]) -> tuple[np.ndarray, list[tuple]]:
    """Return each code's kind and one `split_markup` result per kind. Tags of a kind differ only in their attributes."""
    seen = {}
    first_ids = [
        seen.setdefault((tag[0], tag[1], tag[4]), index)
        for index, tag in enumerate(tags)
        if index > _ROOT
    ]
    first_ids, kinds = np.unique([_DOCUMENT, _ROOT, *first_ids], return_inverse=True)
    return kinds[tag_ids], [tags[index] for index in first_ids.tolist()]


def _compute_nesting(
    kinds: np.ndarray, tags: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth after each token (open elements, including the document) and the token's effect.

    A parser state is the stack of open tags after a token, paired with that token's effect. Transitions are memoized
    per state and token kind.
    """
    error_state = ("html",), TANGLES
    states = [((), OPENS), (("html",), OPENS), error_state]
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    transitions = [{} for _ in states]

    def compute_transition(state_id: int, kind: int) -> int:
        open_tags, effect = states[state_id]
        is_unsupported = (
            effect == TANGLES
            or len(open_tags) >= MAX_DEPTH
            or len(states) >= MOST_NESTINGS
        )
        if (
            is_unsupported
            or (next_state := apply_markup(tags[kind], open_tags))[1] == TANGLES
        ):
            next_state = error_state
        if next_state not in state_ids:
            state_ids[next_state] = len(states)
            states.append(next_state)
            transitions.append({})
        return transitions[state_id].setdefault(kind, state_ids[next_state])

    token_states, remaining_ranges = _walk_in_lockstep(
        kinds, len(tags), compute_transition
    )
    for start, stop in remaining_ranges:
        current = int(token_states[start - 1])
        token_states[start:stop] = [
            current := transitions[current].get(kind)
            or compute_transition(current, kind)
            for kind in kinds[start:stop].tolist()
        ]
    depths, effects = np.array(
        [(len(open_tags) + 1, effect) for open_tags, effect in states], np.uint8
    ).T
    return depths[token_states], effects[token_states]


def _walk_in_lockstep(
    kinds: np.ndarray, n_kinds: int, transition: Callable[[int, int], int]
) -> tuple[np.ndarray, list[tuple]]:
    """Compute the parser state after each token by advancing all pages one token at a time.

    Vectorizing does not pay off for the tails of the few longest pages, so they are returned as unprocessed token ranges.
    """
    documents = np.flatnonzero(kinds == _DOCUMENT)
    sizes = np.diff(documents, append=len(kinds))
    longest_first = np.argsort(-sizes, kind="stable")
    documents = documents[longest_first]
    sizes = sizes[longest_first]
    token_states = np.full(len(kinds), _ROOT)
    n_steps = 2
    token_states[documents] = _DOCUMENT

    if len(sizes) >= FEWEST_ABREAST and n_kinds <= MOST_KINDS_ABREAST:
        n_steps = int(sizes[FEWEST_ABREAST - 1])
        current_states = np.full(len(sizes), _ROOT)
        # No transition leads to the document state, so zero can mark entries that have not been computed yet.
        transition_table = np.zeros(
            MOST_NESTINGS * n_kinds, np.min_scalar_type(MOST_NESTINGS)
        )
        for step, n_pages in enumerate(
            np.searchsorted(-sizes, -np.arange(2, n_steps)).tolist(), 2
        ):
            tokens = documents[:n_pages] + step
            cells = current_states[:n_pages] * n_kinds + kinds[tokens]
            if np.count_nonzero(next_states := transition_table[cells]) < n_pages:
                for cell in set(cells[next_states == 0].tolist()):
                    transition_table[cell] = transition(*divmod(cell, n_kinds))
                next_states = transition_table[cells]
            current_states = token_states[tokens] = next_states.astype(np.int64)

    is_unfinished = sizes > n_steps
    return token_states, sorted(
        zip(
            (documents[is_unfinished] + n_steps).tolist(),
            (documents + sizes)[is_unfinished].tolist(),
        )
    )


def _match_open_close_tokens(
    is_opening: np.ndarray, depths: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the opening tokens sorted by level and, for each token, the token that closes the element it opens.

    A token's level is the number of enclosing elements it leaves open. Within a level, opens and closes alternate.
    """
    offsets, closed_levels = _expand_ranges(
        np.append(levels[1:], 0), depths.astype(np.int64)
    )
    closing_tokens = np.repeat(np.arange(1, len(is_opening) + 1), np.diff(offsets))
    opening_tokens = np.flatnonzero(is_opening)
    ends = np.arange(len(is_opening))
    opening_tokens = opening_tokens[np.argsort(levels[opening_tokens], kind="stable")]
    ends[opening_tokens] = closing_tokens[
        np.argsort(closed_levels.astype(np.uint8), kind="stable")
    ]
    return opening_tokens, ends


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each [start, stop) range into its integers, returned as list offsets and values."""
    sizes = np.maximum(stops - starts, 0)
    offsets = np.append(0, np.cumsum(sizes))
    return offsets, np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def _interleave(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    offsets = np.empty(len(starts) + len(stops), np.int64)
    offsets[::2], offsets[1::2] = starts, stops
    return offsets


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _contains(texts: pa.Array, part: str) -> np.ndarray:
    return pc.match_substring(texts, part).to_numpy(zero_copy_only=False)


def _concat_by_offsets(offsets: np.ndarray, texts: pa.Array) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, texts), _EMPTY_STRING)
