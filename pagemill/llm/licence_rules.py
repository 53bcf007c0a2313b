"""Sentence templates and matching rules for common licence notices."""

from typing import NamedTuple

# Ordered from most to least permissive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)
# "All rights reserved" also appears in many open licence notices, so any licence overrides it.
RIGHTS_RESERVED = "reserved"


class Licence(NamedTuple):
    """A licence and the wordings that declare it. ``identifier`` is its SPDX id, if it has one.

    ``names`` are the aliases accepted in a statement such as "Licensed under ...". Each entry in
    ``notices`` is a sequence of sentences that must appear in that order. A sentence may contain
    alternatives written as ``{one|other}``. Matching ignores case and punctuation.
    """

    identifier: str
    category: str
    names: tuple[str, ...] = ()
    notices: tuple[tuple[str, ...], ...] = ()


# A normalised sentence with this prefix declares the licence whose name follows.
STATEMENT_PREFIX_PATTERN = (
    r"(?:(?:(?:this|the|all|our) )?"
    r"(?:(?:source )?code|article|content|data|dataset|document|documentation|file|library"
    r"|material|package|page|program|project|software|text|work) is )?"
    r"(?:available|distributed|licensed|provided|published|released) under "
    r"(?:the terms of )?(?:the |a )?"
    r"|spdx license identifier "
)
# Prefilter keywords. Every licence statement and every sentence below contains at least one.
CUE_WORDS = (
    "licen",
    "under",
    "permission",
    "redistribut",
    "warrant",
    "reserved",
    "public domain",
)


def _build_gnu_licence(
    identifier: str, title: str, abbreviation: str, version: str
) -> Licence:
    version_template = f"{{v|v |version |}}{version}{'' if '.' in version else '{|.0}'}{{| only| or later}}"
    grant_clause = (
        f"{{This program is free software: |This library is free software: |}}you can redistribute "
        f"it and/or modify it under the terms of the GNU {title} as published by the Free Software "
        "Foundation"
    )
    version_clause = f"either version {version} of the License, or (at your option) any later version"
    names = (
        f"GNU {title} {version_template}",
        f"{{GNU |}}{abbreviation}{{ |}}{version_template}{{| License}}",
    )
    return Licence(
        identifier,
        "copyleft",
        names,
        ((grant_clause, version_clause), (f"{grant_clause}, {version_clause}",)),
    )


def _build_cc_licences(code: str, title: str, category: str) -> list[Licence]:
    suffix = "{| International| Unported| Generic}{| License}"
    return [
        Licence(
            f"CC-{code}-{version}",
            category,
            (f"{{CC {code}|Creative Commons {title}}} {version}{suffix}",),
        )
        for version in ("2.0", "3.0", "4.0")
    ]


# Standard notice texts, as published by the licence stewards.
_BSD_SENTENCES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met",
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution",
)
_BSD_NO_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission"
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors as is and any express or "
    "implied warranties, including, but not limited to, the implied warranties of merchantability "
    "and fitness for a particular purpose are disclaimed"
)
_MIT_SENTENCES = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the Software), to deal in the Software without "
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions",
    "The above copyright notice and this permission notice {(including the next paragraph) |}shall "
    "be included in all copies or substantial portions of the Software",
)
_APACHE_SENTENCES = (
    "Licensed under the Apache License, Version 2.0 (the License)",
    "you may not use this file except in compliance with the License",
)
_ISC_SENTENCES = (
    "Permission to use, copy, modify, {and/or|and} distribute this software for any purpose with "
    "or without fee is hereby granted, provided that the above copyright notice and this "
    "permission notice appear in all copies",
)
_MPL_SENTENCES = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
)
_UNLICENSE_SENTENCES = (
    "This is free and unencumbered software released into the public domain",
)

# Replace a specific copyright holder in a normalised sentence with the generic wording.
HOLDER_NAME_REPLACEMENTS = {
    r"^neither the name of .{1,80}? nor the names of (?:its|their) ": (
        "neither the name of the copyright holder nor the names of its "
    ),
    r"^this software is provided by .{1,80}? as is ": (
        "this software is provided by the copyright holders and contributors as is "
    ),
    r"^(?:copyright|c|\d{4}) .{0,120}?all rights reserved$": "all rights reserved",
}

LICENCES = (
    Licence("CC0-1.0", "public_domain", ("CC0{| 1.0}{| Universal}{| License}",)),
    Licence("Unlicense", "public_domain", ("Unlicense",), (_UNLICENSE_SENTENCES,)),
    Licence("MIT", "permissive", ("MIT{| License}",), (_MIT_SENTENCES,)),
    Licence("ISC", "permissive", ("ISC{| License}",), (_ISC_SENTENCES,)),
    Licence(
        "Apache-2.0",
        "permissive",
        ("Apache {License |}{Version |v|}{2.0|2}{| License}",),
        (_APACHE_SENTENCES,),
    ),
    Licence(
        "BSD-2-Clause",
        "permissive",
        ("{BSD 2-Clause|2-Clause BSD}{| License}",),
        ((*_BSD_SENTENCES, _BSD_DISCLAIMER),),
    ),
    Licence(
        "BSD-3-Clause",
        "permissive",
        ("{BSD 3-Clause|3-Clause BSD}{| License}",),
        ((*_BSD_SENTENCES, _BSD_NO_ENDORSEMENT),),
    ),
    Licence(
        "MPL-2.0",
        "copyleft",
        ("{MPL|Mozilla Public License} {Version |v|v. |}2.0",),
        (_MPL_SENTENCES,),
    ),
    _build_gnu_licence("GPL-2.0", "General Public License", "GPL", "2"),
    _build_gnu_licence("GPL-3.0", "General Public License", "GPL", "3"),
    _build_gnu_licence("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1"),
    _build_gnu_licence("LGPL-3.0", "Lesser General Public License", "LGPL", "3"),
    _build_gnu_licence("AGPL-3.0", "Affero General Public License", "AGPL", "3"),
    *_build_cc_licences("BY", "Attribution", "permissive"),
    *_build_cc_licences("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_licences("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    *_build_cc_licences("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    *_build_cc_licences(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"
    ),
    *_build_cc_licences(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"
    ),
    Licence(
        "LicenseRef-All-Rights-Reserved",
        RIGHTS_RESERVED,
        notices=(("All rights reserved",),),
    ),
)
