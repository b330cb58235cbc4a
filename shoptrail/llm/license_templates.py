"""Text templates for common public licences and their notices, labelled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence. ``family`` is a broad category of what the licence allows."""

    license: str
    family: str
    text: str


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""
_GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_COMMONS_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}

_TEXT_TEMPLATES = (
    Template("MIT", "permissive", _MIT),
    Template("MIT", "permissive", "under the MIT License"),
    Template("ISC", "permissive", _ISC),
    Template("ISC", "permissive", "under the ISC License"),
    Template("BSD-2-Clause", "permissive", _BSD),
    Template("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    Template("BSD-3-Clause", "permissive", _BSD + _BSD_THIRD_CLAUSE),
    Template("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    Template("Apache-2.0", "permissive", _APACHE),
    Template("Apache-2.0", "permissive", "under the Apache License, Version 2.0"),
    Template("Apache-2.0", "permissive", "Apache License 2.0"),
    Template("MPL-2.0", "copyleft", _MOZILLA),
    Template("MPL-2.0", "copyleft", "the Mozilla Public License, Version 2.0"),
    Template("Unlicense", "public domain", _UNLICENSE),
    Template("CC0-1.0", "public domain", "CC0 1.0 Universal"),
    Template("LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved"),
    *(
        Template(f"LicenseRef-{code}", "copyleft", f"under the {name}")
        for code, (name, _) in _GNU_LICENSES.items()
    ),
    *(
        Template(
            f"{code}-{float(version)}",
            "copyleft",
            notice.format(name=name, version=version),
        )
        for code, (name, versions) in _GNU_LICENSES.items()
        for version in versions
        for notice in (
            _GNU_NOTICE,
            "under the {name}, version {version}",
            "under the {name} v{version}",
        )
    ),
    *(
        Template(f"CC-{code}-{version}", family, notice)
        for code, (name, family) in _COMMONS_LICENSES.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
        for notice in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ),
)
_SPDX_TEMPLATES = {
    name: Template(name, family, f"SPDX-License-Identifier: {name}")
    for name, family, _ in _TEXT_TEMPLATES
    if not name.startswith("LicenseRef")
}

TEMPLATES = (*_TEXT_TEMPLATES, *_SPDX_TEMPLATES.values())
