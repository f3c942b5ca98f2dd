"""Words used in code identifiers, at the frequencies found in the Python standard library."""

from __future__ import annotations

import re
from importlib import import_module

_MODULES = """
    argparse asyncio calendar codecs collections collections.abc configparser csv datetime
    difflib email.message ftplib functools http.client http.cookiejar inspect io json logging
    mailbox optparse os pathlib pickle random shutil statistics subprocess tarfile threading
    typing unittest urllib.request xml.etree.ElementTree zipfile""".split()

_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")


def identifier_words() -> list[str]:
    """Return the lowercased words in the public names of ``_MODULES`` and their class members."""
    names = set()
    for module in map(import_module, _MODULES):
        exported = (getattr(module, name, None) for name in module.__all__)
        names.update(
            module.__all__, *(vars(obj) for obj in exported if isinstance(obj, type))
        )
    public_names = sorted(name for name in names if not name.startswith("_"))
    return [word.lower() for name in public_names for word in _WORD.findall(name)]
