"""Made-up web pages from which the main-text model learns.

Blocks of the main text stand in an element marked with the attribute ``data-main``; ``data-rest`` ends such a stretch
inside it. The model never sees these attributes.
"""

from __future__ import annotations

import random

PAGES = [
    """<html><head><title>News</title></head><body><header><a href="/">The Daily</a><p>Independent since 1950</p></header>
    <nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li></ul></nav><div class="ad">Buy two lamps and pay for only one of them today.</div>
    <article data-main><h1>River rises</h1><p>The river rose by two metres on Monday night, and the old bridge was closed.</p><p>Nobody was hurt.</p>
    <p>Read the <a href="/r">report</a> for more about the flood of last year and what followed.</p></article>
    <footer>&copy; The Daily. All rights reserved.</footer></body></html>""",
    """<body><div id="cookie-notice"><p>We use cookies to make this site work. Please accept them to go on reading.</p><button>Accept</button></div>
    <div class="header"><h2>Garden Blog</h2></div><div class="menu"><a href="/">Home</a> <a href="/about">About</a></div>
    <div class="post-content" data-main><h1>Tomatoes</h1><p>Sow the seeds in March and keep them warm.</p><ul><li>Water daily</li><li>Turn the pots</li></ul><p>Plant them out in May.</p></div>
    <div class="comments"><h3>3 comments</h3><p>Great article, I tried it last year and it worked very well for me.</p><p>Thanks!</p></div>
    <div class="sidebar"><h3>Recent posts</h3><p>How to store apples through the winter without losing any.</p></div><div class="footer">Written by Ann</div></body>""",
    """<body><header><nav><a href="/">Start</a></nav><h1>Museum</h1></header><main data-main><h1>Opening hours</h1><section><h2>Winter</h2><p>From ten to four.</p></section>
    <section><h2>Summer</h2><p>From nine to six, and on Thursdays until late in the evening.</p></section><aside data-rest><p>Become a friend of the museum and get free entry for a year.</p></aside>
    <p>Closed on Mondays.</p></main><aside><h3>Shop</h3><p>New posters of the spring show have arrived this week.</p></aside><footer><p>Museum Street 1</p></footer></body>""",
    """<body><article data-main><header><h1>Night trains return</h1></header><p>Three new lines will open next year.</p><div class="advert" data-rest><p>Hotels near you from forty a night. Book now and save.</p></div>
    <blockquote>We are very glad.</blockquote><p>Tickets go on sale in autumn.</p><footer data-rest>Filed under travel</footer></article>
    <section id="comments"><article><p>I have waited for this for many years, what wonderful news.</p></article><article><p>Finally.</p></article></section></body>""",
    """<body><table><tr><td class="nav"><a href="/1">Part one</a><br><a href="/2">Part two</a></td></tr></table>
    <div id="content" data-main><p>It was late when the ship came in, and the harbour lay dark.</p><p>No one spoke.</p><table><tr><td>Wind</td><td>7</td></tr></table></div>
    <form><label>Search</label><p>Type a word and press enter to find a page.</p></form></body>""",
    """<body><p data-main>A plain page without any structure holds only this text, which goes on for a while.</p><p data-main>It has a second paragraph, too.</p><p data-main>Short.</p></body>""",
    """<body><ul><li><a href="/x">One</a></li><li><a href="/y">Two</a></li><li><a href="/z">Three</a></li></ul><h1 data-main>On maps</h1>
    <p data-main>Every map leaves something out, and that is why it is of use to those who travel.</p><p data-main>Some maps lie.</p><p>Copyright 2020 by the author. All rights reserved.</p></body>""",
    """<body><div class="newsletter-signup"><p>Get our best stories every morning, free of charge.</p></div><div class="article-body" data-main><h2>Bread</h2><p>Mix flour and water. Wait a day.</p>
    <div class="related-links" data-rest><p>See also: how to keep a starter alive for years.</p></div><p>Bake it hot.</p><pre>230 C</pre></div>
    <div class="share-buttons"><a href="#">Share</a></div><div class="user-comments"><div class="comment-body"><p>My bread was too wet, what should I do about it?</p></div></div></body>""",
    """<body><div role="navigation"><a href="/">Top</a></div><div role="main" data-main><h1>Bees</h1><p>Bees dance to tell where flowers are.</p><p>They see colours that we do not.</p></div>
    <div role="complementary"><p>Honey from our own hives is now for sale in the shop.</p></div><div role="contentinfo"><p>Contact us by letter.</p></div></body>""",
    """<body><div class="banner notice"><p>This site will be down for repairs on Sunday from two to four.</p></div><nav>Menu</nav><div class="wrapper"><div class="entry" data-main><h1>Snow</h1>
    <p>Snow fell.</p><p>It fell all night long, and in the morning the whole town was white and still.</p><figure><figcaption>The square at dawn</figcaption></figure></div>
    <div class="widget"><p>Weather for the next five days: cold and clear.</p></div></div></body>""",
    """<body><nav><ul><li><a href="/">Home</a></li><li><a href="/all">All the guides of this site</a></li></ul></nav><article data-main><h1>Where to read more</h1>
    <ul><li><a href="/1">A short history of glass</a></li><li><a href="/2">Glass</a></li><li>Windows, old and new</li><li><a href="/3">How a bottle is blown, step by step, with many pictures</a></li></ul>
    <p><a href="/4">All sources</a></p><ol><li>Sand</li><li>Soda and some lime from a quarry</li></ol></article><footer><ul><li>Imprint</li><li><a href="/p">Privacy and terms of use</a></li></ul></footer></body>""",
    """<body><div class="story" data-main><h2>Steps</h2><ol><li>Cut the paper in half</li><li><a href="/f">Fold it</a></li><li>Done</li></ol><div>Keep it dry and flat</div><table><tr><td>Size</td><td><a href="/a4">A4</a></td></tr></table></div>
    <aside><ul><li>Glue</li><li>Scissors for children and for adults</li></ul><table><tr><td>Price</td></tr></table></aside><footer><div>Made with care in a small town by the sea.</div></footer></body>""",
]

#: What elements around each part of a page are called: names of ids and classes in several languages.
NAMES = {
    "top": "header masthead banner site-header topbar kopf kopfzeile entete cabecera branding logo page-top",
    "menu": "nav menu navbar navigation main-menu site-nav hauptmenue menue menu-principal navegacion breadcrumb links",
    "notice": "cookie-notice consent gdpr hinweis cookie-banner aviso avis notice modal popup",
    "advert": "ad advert ads sponsored promo werbung anzeige publicite publicidad banner-ad teaser-ad",
    "main": "content article post entry story main inhalt artikel beitrag contenu contenido articulo text haupttext article-body post-content entry-content",
    "side": "sidebar aside widget related recommended seitenleiste randspalte marge lateral recent-posts more-stories tags share social",
    "replies": "comments replies discussion kommentare antworten commentaires comentarios disqus respond comment-list",
    "form": "search newsletter signup login suche anmeldung recherche buscar subscribe contact-form",
    "bottom": "footer site-footer fuss fusszeile pied pie-de-pagina imprint impressum colophon bottom copyright",
}
#: Names that say nothing about the part; they stand beside the others, and on the body.
NOISE = "row col-8 wrap container box clearfix has-sidebar js-on share-enabled search-result inner grid u-mt2 section block home theme-dark comment-open layout3".split()
ELEMENTS = {"top": "header", "menu": "nav", "main": "article", "side": "aside", "bottom": "footer", "form": "form"}
SYLLABLES = "ka lo mi ter sen ju ban dor el fi gra hu in ost pel qua ri su tam ul ver wo xi yor zen".split()


def varied_pages(count: int, seed: int = 8) -> list[str]:
    """Made-up labelled pages of many layouts: old and new elements, telling, foreign and meaningless names, or none."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(least, most)))

    def sentences(least: int, most: int) -> str:
        return " ".join(words(5, 16).capitalize() + draw.choice(".....?!") for _ in range(draw.randint(least, most)))

    def linked(least: int, most: int) -> str:
        links = [f'<a href="/{k}">{words(1, 3)}</a>' for k in range(draw.randint(least, most))]
        return "<ul><li>" + "</li><li>".join(links) + "</li></ul>" if draw.random() < 0.6 else " ".join(links)

    def paragraph(tag: str = "p") -> str:
        return f"<{tag}>{sentences(1, 5)}</{tag}>"

    def body() -> str:
        parts = [f"<h1>{words(2, 8)}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(2, 9)):
            kind = draw.random()
            parts.append(
                paragraph("div") if kind < 0.12 else f"<h2>{words(1, 5)}</h2>" if kind < 0.25 else f"<ul><li>{words(2, 9)}</li><li>{words(2, 9)}</li></ul>" if kind < 0.33
                else f"<p>{words(1, 4)}.</p>" if kind < 0.42 else f"<blockquote>{sentences(1, 2)}</blockquote>" if kind < 0.47 else paragraph())
            if draw.random() < 0.06:
                parts.append(part("advert", " data-rest"))
        return "".join(parts)

    def inside(role: str) -> str:
        if role == "menu" or role == "top" and draw.random() < 0.5:
            return linked(2, 8)
        if role == "replies":
            return f"<h3>{words(1, 3)}</h3>" + "".join(f"<{t}>{sentences(1, 3)}</{t}>" for t in draw.choices(["p", "li", "article", "div"], k=draw.randint(1, 5)))
        if role == "side":
            return f"<h3>{words(1, 3)}</h3>" + (linked(2, 6) if draw.random() < 0.6 else f"<p>{sentences(1, 2)}</p>")
        if role == "form":
            return f"<label>{words(1, 3)}</label><p>{words(3, 9)}</p><button>{words(1, 2)}</button>"
        return f"<p>{'&copy; ' if role == 'bottom' and draw.random() < 0.6 else ''}{words(3, 12)}</p>" + (linked(1, 5) if draw.random() < 0.3 else "")

    def part(role: str, mark: str = "") -> str:
        if bare:
            return f"<div{mark}>{body() if role == 'main' else inside(role)}</div>"
        element = ELEMENTS.get(role, "section") if draw.random() < 0.4 else "div"
        names = draw.sample(NOISE, draw.randint(0, 2)) + ([draw.choice(NAMES[role].split())] if element == "div" and draw.random() < 0.9 or draw.random() < 0.5 else [])
        draw.shuffle(names)
        attribute = f' {draw.choice(["class", "id", "class"])}="{" ".join(names)}"' if names else ""
        text = body() if role == "main" else inside(role)
        if draw.random() < 0.2:
            text = f"<div>{text}</div>"
        return f"<{element}{attribute}{mark}>{text}</{element}>"

    pages = []
    for number in range(count):
        bare = number % 5 == 0
        before = [role for role in ("notice", "top", "menu", "advert", "form", "side") if draw.random() < 0.45]
        after = [role for role in ("advert", "side", "replies", "form", "bottom") if draw.random() < 0.5]
        rows = [*map(part, before), part("main", " data-main"), *map(part, after)]
        pages.append(f'<html><body class="{" ".join(draw.sample(NOISE, 2))}">{"".join(rows)}</body></html>')
    return pages
