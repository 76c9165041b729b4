"""Grant, header and notice templates for common public licenses, identified by SPDX ID."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for one ``form`` of a license, such as a grant, header or notice."""

    license: str
    form: str
    text: str


_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)


def _build_gnu_templates(
    license_id: str, family: str, version: str
) -> tuple[Template, Template]:
    name = f"GNU {family} Public License"
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation, either version {version} of "
        "the License, or (at your option) any later version."
    )
    notice = f"This work is licensed under the {name}, version {version}."
    return Template(license_id, "header", header), Template(
        license_id, "notice", notice
    )


def _build_creative_commons_templates(
    code: str, terms: str
) -> tuple[Template, Template]:
    header = f"This work is licensed under a Creative Commons {terms} 4.0 International License."
    return (
        Template(f"CC-{code}-4.0", "header", header),
        Template(f"CC-{code}-4.0", "notice", f"Licensed under CC {code} 4.0."),
    )


TEMPLATES = (
    Template("MIT", "notice", "Released under the MIT License."),
    Template(
        "MIT",
        "grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0."),
    Template(
        "Apache-2.0",
        "header",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template("BSD-2-Clause", "grant", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        "grant",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "ISC",
        "grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        template
        for license_id, args in _GNU_LICENSES.items()
        for template in _build_gnu_templates(license_id, *args)
    ),
    *(
        template
        for args in _CREATIVE_COMMONS_TERMS.items()
        for template in _build_creative_commons_templates(*args)
    ),
    Template("LicenseRef-Proprietary", "notice", "All rights reserved."),
)

# Every template contains one of these keywords, so only the surrounding text needs scanning.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "permission",
    "redistribut",
    "reserved",
    "unencumbered",
)
