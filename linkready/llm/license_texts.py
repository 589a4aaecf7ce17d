"""Reference phrases for detecting common licenses, as (label, text) pairs."""

# License names that appear in nearly every notice. Reports count these separately.
BASE_PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

# Creative Commons terms beyond attribution, and the licenses that combine them.
_CC_TERMS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
_CC_LICENSES = ("nc", "nd", "sa", "nc-nd", "nc-sa")
_CC_NAMES = {
    f"cc-by-{code}": "Attribution-" + "-".join(map(_CC_TERMS.get, code.split("-")))
    for code in _CC_LICENSES
}

# SPDX versions by license family. A versioned identifier is unambiguous even without the SPDX tag.
_SPDX_VERSIONS = {
    "agpl": ("3.0",),
    "apache": ("1.1", "2.0"),
    "bsd": ("2-Clause", "3-Clause"),
    "cc0": ("1.0",),
    "epl": ("1.0", "2.0"),
    "gpl": ("2.0", "3.0"),
    "isc": (),
    "lgpl": ("2.0", "2.1", "3.0"),
    "mit": (),
    "mpl": ("1.1", "2.0"),
    "unlicense": (),
    "zlib": (),
}

# Additional license names and standard phrases, which require an exact phrase match.
LICENSE_NAMES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("bsd", "BSD License"),
    ("cc-by", "Creative Commons Attribution"),
    ("epl", "Eclipse Public License"),
    ("isc", "ISC License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mpl", "Mozilla Public License"),
    *((label, label) for label in _CC_NAMES),
    *((label, f"Creative Commons {name}") for label, name in _CC_NAMES.items()),
    *(
        (label, f"creativecommons.org/licenses/{label[3:]}")
        for label in ("cc-by", *_CC_NAMES)
    ),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_VERSIONS),
    *(
        (label, f"{label}-{version}")
        for label, versions in _SPDX_VERSIONS.items()
        for version in versions
    ),
)

_GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "{} Public License as published by the Free Software Foundation"
)
_GNU_WARRANTY = (
    "This {} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
    "{} Public License for more details"
)

# The opening sentences of standard notices.
_OPENING_PARAGRAPHS = (
    ("agpl", _GNU_NOTICE.format("program", "Affero General")),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("gpl", _GNU_NOTICE.format("program", "General")),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", _GNU_NOTICE.format("library", "Lesser General")),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Later paragraphs of standard notices, which often remain when the opening is truncated.
_LATER_PARAGRAPHS = (
    ("agpl", _GNU_WARRANTY.format("program", "Affero General")),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    (
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer",
    ),
    (
        "bsd",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY '
        "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO",
    ),
    ("gpl", _GNU_WARRANTY.format("program", "General")),
    (
        "isc",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE",
    ),
    ("lgpl", _GNU_WARRANTY.format("library", "Lesser General")),
    (
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    (
        "mit",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT",
    ),
    (
        "unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary",
    ),
    (
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote "
        "the original software",
    ),
)

# Notices are fuzzy-matched, so minor rewording is tolerated.
NOTICES = _OPENING_PARAGRAPHS + _LATER_PARAGRAPHS
