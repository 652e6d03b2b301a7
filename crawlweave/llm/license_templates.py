"""Text templates used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence ``label`` and one reference text. A ``base`` template requires an exact match."""

    label: str
    text: str
    base: bool = False


# Key clauses of well-known public licences and their standard notices.
_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the
    terms of the GNU {variant} General Public License as published by the Free Software Foundation,
    either version {version} of the License, or (at your option) any later version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
    2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
    free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
    code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means."""
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including
    commercial applications, and to alter it and redistribute it freely, subject to the following
    restrictions: 1. The origin of this software must not be misrepresented; you must not claim that
    you wrote the original software."""

TEMPLATES = (
    Template("mit", "under the MIT License", base=True),
    Template("apache-2", "Apache License, Version 2", base=True),
    Template("cc-by-nc", "CC BY-NC", base=True),
    Template(
        "agpl-3", _GNU_NOTICE.format(work="program", variant="Affero", version="3")
    ),
    Template("agpl-3", "GNU Affero General Public License, version 3"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", _APACHE_NOTICE),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2", _BSD_CONDITIONS),
    Template("bsd-2", "BSD 2-Clause"),
    Template("bsd-3", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template("bsd-3", "BSD 3-Clause"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", _GNU_NOTICE.format(work="program", variant="", version="2")),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", _GNU_NOTICE.format(work="program", variant="", version="3")),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("isc", _ISC),
    Template(
        "lgpl-2.1", _GNU_NOTICE.format(work="library", variant="Lesser", version="2.1")
    ),
    Template("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    Template(
        "lgpl-3", _GNU_NOTICE.format(work="library", variant="Lesser", version="3")
    ),
    Template("lgpl-3", "GNU Lesser General Public License, version 3"),
    Template("mit", _MIT),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl-2", _MPL_NOTICE),
    Template("mpl-2", "Mozilla Public License, version 2"),
    Template("unlicense", _UNLICENSE),
    Template("zlib", _ZLIB),
)
