"""Training data for the default block classifier: a few synthetic pages in common layouts.

The classifier uses only counts and markup, not word content, so the pages contain placeholder
text. Every word of the main text is ``MAIN_WORD``, which serves as the label.
"""

MAIN_WORD = "kept"


def _render_main(*lengths: int, tag: str = "p", linked: int = 0) -> str:
    return _render_blocks(MAIN_WORD, lengths, tag, linked)


def _render_boilerplate(*lengths: int, tag: str = "p", linked: int = 0) -> str:
    return _render_blocks("left", lengths, tag, linked)


def _render_links(*lengths: int) -> str:
    return f"<ul>{''.join(_render_boilerplate(length, tag='li', linked=length) for length in lengths)}</ul>"


def _render_blocks(word: str, lengths: tuple[int, ...], tag: str, linked: int) -> str:
    link = f"<a href='/'>{f'{word} ' * linked}</a>" if linked else ""
    return "".join(
        f"<{tag}>{f'{word} ' * (length - linked)}{link}</{tag}>" for length in lengths
    )


EXAMPLE_PAGES = {
    "news story": f"""
        <header>{_render_boilerplate(3, tag="h1")}{_render_boilerplate(7)}</header><nav>{_render_links(1, 1, 2, 1)}</nav>
        <div class="cookie-notice">{_render_boilerplate(38)}</div>
        <article>{_render_main(9, tag="h1")}{_render_main(54, 3, 71)}{_render_main(4, tag="h2")}{_render_main(40, linked=5)}
        <div class="ad">{_render_boilerplate(14)}</div>{_render_main(1, 120, 2)}</article>
        <section id="comments">{_render_boilerplate(2, tag="h3")}{_render_boilerplate(45, 8, 90)}</section>
        <footer>{_render_boilerplate(22)}</footer>""",
    "short note": f"""
        <nav>{_render_links(1, 1, 1)}</nav><div class="promo">{_render_boilerplate(25)}</div>
        <article>{_render_main(1, tag="h1")}{_render_main(1)}</article><footer>{_render_boilerplate(11)}</footer>""",
    "guide with lists and a table": f"""
        <div role="navigation">{_render_links(2, 1, 1)}</div>
        <main>{_render_main(5, tag="h1")}{_render_main(28, linked=9)}<ul>{_render_main(2, 4, 1, tag="li")}</ul>
        {_render_main(8, linked=4)}{_render_main(6, 5, linked=3)}<table><tr>{_render_main(1, 2, tag="td")}</tr></table>
        {_render_main(16, tag="pre")}{_render_main(33)}<form>{_render_boilerplate(12, 2)}</form></main>
        <aside>{_render_boilerplate(2, tag="h2")}{_render_boilerplate(64)}{_render_links(5, 7)}</aside>""",
    "article with unnamed link lists": f"""
        <article>{_render_links(1, 1, 2)}{_render_main(7, tag="h1")}{_render_main(48)}{_render_main(3, linked=3)}{_render_main(61)}
        {_render_main(6, linked=6)}{_render_main(19)}{_render_main(5, linked=4)}{_render_main(7)}{_render_main(2, linked=2)}
        {_render_main(12)}{_render_main(1, linked=1)}{_render_main(9, 75)}{_render_links(6, 8, 5, 11)}</article>""",
    "article with link lists between its paragraphs": f"""
        <main>{_render_main(4, tag="h1")}{_render_links(1, 2)}{_render_main(52)}{_render_links(7, 5, 9)}{_render_main(26)}
        {_render_main(4, linked=4)}{_render_main(88)}{_render_links(3, 3)}{_render_main(14)}{_render_boilerplate(3, linked=3)}</main>""",
    "long discussion": f"""
        <div class="notice">{_render_boilerplate(21)}</div><header>{_render_boilerplate(2, tag="h1")}</header>
        <article>{_render_main(5, tag="h1")}{_render_main(17, 8)}</article>
        <div class="replies">{_render_boilerplate(140, 95, 210, 66)}</div><div>{_render_boilerplate(80, 115, 72)}</div>""",
    "article among unnamed boxes": f"""
        <div>{_render_boilerplate(4)}{_render_links(1, 2, 1)}</div><div>{_render_boilerplate(31)}</div>
        <article>{_render_main(12, tag="h1")}{_render_main(6, 2, 44, 9)}</article>
        <div>{_render_boilerplate(52)}</div><div>{_render_boilerplate(27)}</div><div>{_render_boilerplate(83)}</div>
        <div>{_render_boilerplate(9, linked=2)}</div>""",
    "blog of named divisions": f"""
        <div id="header">{_render_boilerplate(2, tag="h1")}</div><div class="menu">{_render_links(1, 1, 1, 1)}</div>
        <div class="post">{_render_main(6, tag="h2")}<div class="text">{_render_main(85, 12, 4)}
        {_render_main(21, tag="blockquote")}{_render_main(37)}</div><div class="share">{_render_boilerplate(3)}</div></div>
        <div class="comment">{_render_boilerplate(2, 58)}</div><div class="comment">{_render_boilerplate(2, 17)}</div>
        <div class="sidebar">{_render_boilerplate(41)}</div><div id="footer">{_render_boilerplate(6)}</div>""",
    "headline above the text": f"""
        <div>{_render_links(1, 1, 2, 1)}</div><div>{_render_main(8, tag="h1")}</div>
        <div>{_render_main(66, 5, 47, 23)}</div><div>{_render_boilerplate(2, tag="h3")}{_render_links(7, 4, 9)}</div>
        <div>{_render_boilerplate(13)}</div>""",
    "short headline above the text": f"""
        <div>{_render_boilerplate(2, tag="h1", linked=2)}{_render_boilerplate(18)}</div>{_render_main(2, tag="h1")}
        <div>{_render_main(14, 92, 30)}</div><div>{_render_boilerplate(5, linked=4)}</div><div>{_render_boilerplate(24)}</div>""",
    "headline above the article": f"""
        <div>{_render_boilerplate(1, tag="h1", linked=1)}</div><nav>{_render_links(1, 2)}</nav>{_render_main(13, tag="h1")}
        <article>{_render_main(3, 58)}</article><div>{_render_boilerplate(16)}</div>""",
    "unnamed divisions": f"""
        <div>{_render_boilerplate(3)}</div><div>{_render_boilerplate(6, tag="div", linked=6)}</div>
        <div>{_render_boilerplate(29, linked=2)}</div><div>{_render_main(10, tag="h1")}{_render_main(57, 2, 8, 101, 15)}</div>
        <div><div>{_render_boilerplate(2, linked=2)}{_render_boilerplate(36)}</div>
        <div>{_render_boilerplate(1, linked=1)}{_render_boilerplate(62)}</div></div><div>{_render_links(1, 2, 1)}{_render_boilerplate(10)}</div>""",
    "table layout": f"""
        <table><tr><td>{_render_boilerplate(4)}</td></tr><tr><td>{_render_links(1, 2, 1, 3)}</td>
        <td>{_render_main(5, tag="h2")}{_render_main(73, 26, 3)}</td><td>{_render_boilerplate(12, linked=3)}</td></tr>
        <tr><td>{_render_boilerplate(8)}</td></tr></table>""",
    "text in several sections": f"""
        <div>{_render_links(1, 1, 1)}</div><section>{_render_main(6, tag="h1")}{_render_main(90, 55)}</section>
        <section>{_render_main(68, 104, 59)}</section><section>{_render_main(130, 77)}</section>
        <div>{_render_links(2, 1)}{_render_boilerplate(7)}</div>""",
    "lead apart from the text": f"""
        <div class="opening">{_render_main(7, tag="h1")}{_render_main(41)}</div>
        <div class="copy">{_render_main(96, 3, 64, 120)}{_render_links(4, 6, 5)}</div><div>{_render_boilerplate(19)}</div>""",
    "story in two articles": f"""
        <article>{_render_main(8, tag="h1")}{_render_main(62, 35)}</article><div class="ad">{_render_boilerplate(20)}</div>
        <article>{_render_main(49, 4, 81)}</article>
        <article>{_render_boilerplate(6, tag="h2", linked=6)}{_render_boilerplate(34)}</article>""",
    "story in several divisions": f"""
        <div>{_render_main(5, tag="h1")}{_render_main(58, 43)}</div><div>{_render_main(67, 2, 39)}</div>
        <div>{_render_main(3, tag="h2")}{_render_main(110)}</div><div>{_render_links(1, 2)}{_render_boilerplate(23)}</div>""",
    "bare page": f"""
        {_render_links(1, 1, 2)}{_render_main(4, tag="h1")}{_render_main(42, 6, 18)}{_render_boilerplate(4, linked=4)}
        {_render_boilerplate(3, linked=3)}<div>{_render_boilerplate(9)}</div>""",
}
