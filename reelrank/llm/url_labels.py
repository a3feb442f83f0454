"""Labelled URLs for the URL model: unwanted and ordinary hosts and paths.

Every topic below names hosts and paths of its kind.  Companion words, subdomains,
domains and page names are dealt to both kinds alike, so that only the topic
tells them apart.
"""

from __future__ import annotations

import random

UNWANTED = """
    casino poker slots jackpot roulette blackjack betting bets bookie gambling lottery bingo
    pills viagra cialis pharmacy meds steroids slimming dietpills painkillers
    adult porn xxx sex cams escorts nude hentai milf hookup
    spam ads adserver adclick popunder banners tracker clickbait linkfarm doorway
    payday loans fastcash getrich forex replica fakewatches warez cracks keygen serials
""".split()

ORDINARY = """
    library museum school college university science history geography physics biology chemistry
    weather news journal gazette magazine books poetry stories reading writing language grammar
    garden flowers forest river mountain ocean birds animals farming nature climate energy
    recipes kitchen bakery coffee cooking travel hotels railway airport maps cities streets
    football tennis cycling running chess music theatre cinema painting photos design pottery
    hospital clinic dentist doctors nursing charity church council parliament embassy court
    software developers databases compiler linux python hardware robotics engineering
    furniture clothing shoes toys tools bicycles cars insurance accounting bank post housing
    parents children family wedding thread other theory north south eastern western than then
    brother weather leather station nation section motion handle table stable able sharing
""".split()

COMPANIONS = """
    free win cheap best online top my world club track farm shop x daily direct
    hub zone land house point net24 first new easy city
""".split()
SUBDOMAINS = ("", "", "www.", "m.", "blog.")
DOMAINS = ("com", "org", "net", "info", "co.uk", "de", "fr", "example.com", "example.org", "example.net")
FOLDERS = ("", "/en", "/de", "/fr", "/es", "/pages", "/2024")
HOSTS_PER_TOPIC = 12


def labelled_urls() -> list[tuple[str, str, str]]:
    """Rows ``(host, path, verdict)``, the same on every call."""
    rng = random.Random(0)
    rows = []
    for verdict, topics in (("block", UNWANTED), ("allow", ORDINARY)):
        for topic in topics:
            for number in range(HOSTS_PER_TOPIC):
                companion = rng.choice(COMPANIONS)
                name = rng.choice((topic, f"{topic}-{companion}", f"{companion}-{topic}", f"{companion}{topic}"))
                page = f"/{rng.randint(1, 9999)}{rng.choice(('', '/', '.html'))}"
                if number % 6 == 0:
                    name, page = f"{companion}-{rng.choice(COMPANIONS)}", f"/{topic}{page}"
                rows.append((f"{rng.choice(SUBDOMAINS)}{name}.{rng.choice(DOMAINS)}",
                             rng.choice(FOLDERS) + page, verdict))
    return rows
