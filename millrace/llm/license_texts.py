"""Wordings by which a text states its licence, as (licence, wording)."""

_MIT_GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    'limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of '
    'the Software, and to permit persons to whom the Software is furnished to do so, subject to the following '
    'conditions: The above copyright notice and this permission notice shall be included in all copies or '
    'substantial portions of the Software.')
_MIT_DISCLAIMER = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not '
    'limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no '
    'event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in '
    'an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use '
    'or other dealings in the software.')
_BSD_SOURCE = (
    'Redistribution and use in source and binary forms, with or without modification, are permitted provided that '
    'the following conditions are met: Redistributions of source code must retain the above copyright notice, '
    'this list of conditions and the following disclaimer.')
_BSD_BINARY = (
    'Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the '
    'following disclaimer in the documentation and/or other materials provided with the distribution.')
_BSD_NAMES = (
    'Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote '
    'products derived from this software without specific prior written permission.')
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    'warranties, including, but not limited to, the implied warranties of merchantability and fitness for a '
    'particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any '
    'direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, '
    'procurement of substitute goods or services; loss of use, data, or profits; or business interruption) '
    'however caused and on any theory of liability, whether in contract, strict liability, or tort (including '
    'negligence or otherwise) arising in any way out of the use of this software, even if advised of the '
    'possibility of such damage.')
_ISC_GRANT = (
    'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is '
    'hereby granted, provided that the above copyright notice and this permission notice appear in all copies.')
_ISC_DISCLAIMER = (
    'The software is provided "as is" and the author disclaims all warranties with regard to this software '
    'including all implied warranties of merchantability and fitness. In no event shall the author be liable for '
    'any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of '
    'use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of '
    'or in connection with the use or performance of this software.')
_ZLIB = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
    'held liable for any damages arising from the use of this software. Permission is granted to anyone to use '
    'this software for any purpose, including commercial applications, and to alter it and redistribute it '
    'freely, subject to the following restrictions: The origin of this software must not be misrepresented; you '
    'must not claim that you wrote the original software. If you use this software in a product, an '
    'acknowledgment in the product documentation would be appreciated but is not required. Altered source '
    'versions must be plainly marked as such, and must not be misrepresented as being the original software. This '
    'notice may not be removed or altered from any source distribution.')
_UNLICENSE = (
    'This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, '
    'publish, use, compile, sell, or distribute this software, either in source code form or as a compiled '
    'binary, for any purpose, commercial or non-commercial, and by any means.')

_GNU = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"),
        ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

LICENSE_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_DISCLAIMER}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
      for name, kind, version in _GNU),
    *((f"{name}-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                           f"GNU {kind}General Public License as published by the Free Software Foundation, either version "
                           f"{version} of the License, or (at your option) any later version.")
      for name, kind, version in _GNU),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD", _BSD_SOURCE),      # as far as the clauses by which the BSD licences differ
    ("BSD-2-Clause", f"{_BSD_SOURCE} {_BSD_BINARY} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_SOURCE} {_BSD_BINARY} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("ISC", _ISC_GRANT),
    ("ISC", f"{_ISC_GRANT} {_ISC_DISCLAIMER}"),
    ("Zlib", _ZLIB),
    ("Unlicense", _UNLICENSE),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {where} License.")
      for short, long in _COMMONS for version, where in (("4.0", "International"), ("3.0", "Unported"))),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short, _ in _COMMONS for version in ("4.0", "3.0")),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]
