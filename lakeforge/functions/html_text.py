"""HTML to heading-preserving text, as a small per-document helper for an Arrow-batched UDF."""

from __future__ import annotations

from html.parser import HTMLParser

HEADING_TAGS = {"h1": 1, "h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}
# Elements whose content is not visible text.
HIDDEN_TAGS = {"head", "title", "script", "style", "template", "noscript"}
# Elements that end a line of text.
BLOCK_TAGS = {
    "p", "div", "br", "li", "ul", "ol", "table", "tr", "td", "th", "section", "article",
    "header", "footer", "nav", "pre", "blockquote", "hr", "dd", "dt", "dl", "main", "aside",
}


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.current: list[str] = []
        self.hidden = 0
        self.heading: int | None = None

    def _flush(self):
        text = " ".join("".join(self.current).split())
        if text:
            self.lines.append(("#" * self.heading + " " + text) if self.heading else text)
        self.current = []

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        elif tag in HEADING_TAGS:
            self._flush()
            self.heading = HEADING_TAGS[tag]
        elif tag in BLOCK_TAGS:
            self._flush()

    def handle_endtag(self, tag):
        if tag in HIDDEN_TAGS:
            self.hidden = max(0, self.hidden - 1)
        elif tag in HEADING_TAGS:
            self._flush()
            self.heading = None
        elif tag in BLOCK_TAGS:
            self._flush()

    def handle_data(self, data):
        if not self.hidden:
            self.current.append(data)


def html_to_text(html: str | None) -> str | None:
    """Visible text of an HTML page in document order; h1-h6 become '#'-prefixed lines; the title is dropped."""
    if html is None:
        return None
    parser = _TextCollector()
    parser.feed(html)
    parser.close()
    parser._flush()
    return "\n".join(parser.lines)
