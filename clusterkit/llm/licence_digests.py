"""Long licences by the digest of their entire text in canonical form.

A licence has several rows where it is passed on in several wordings, or with and without the
notes on how to apply it. ``licences.text_digest`` gives the digest of a text; all of them have
to be made again from the licences' texts when the canonical form changes.
"""

LONG_LICENCES = [
    ("Apache-2.0", "38c376913e5ec71bb659b290ef177679562b5ed19f590147f11ea6a1a4aff518"),
    ("Apache-2.0", "54879a6fe75ef7cc3c3e728fa9c903f060984b59c4f528d8638901eb9f776067"),
    ("Apache-2.0", "63ca9ce27a74cc6ff5b08bf30a2fb60400aa083943e89c2cb4636c8029bca412"),
    ("Apache-2.0", "7d90a4002ba5564235293c03dca44048e3748cc4b401705ec681c0faccf9aab7"),
    ("Artistic-1.0-Perl", "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702"),
    ("CC-BY-SA-4.0", "03cc6eb5d47f7d37bc919070ad3750837eab74f9f9eadf770e5466babec417fc"),
    ("CC-BY-SA-4.0", "0d924d67ca673fd82328ccb91fed7e75b07cb755a6d4f924b63ba316deefc5c3"),
    ("CC-BY-SA-4.0", "80b3d22668b163eb5d9dbe8c5e60a3e9b2be7c6a685cac004ad032185ee47cc2"),
    ("CC0-1.0", "13a06619caac563ef75dbb6b16c7b185cd8a7255a4c7134aecf15ed03eeb0b9e"),
    ("GFDL-1.2", "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60"),
    ("GFDL-1.3", "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826"),
    ("GPL-1.0", "422dc6ece1afadb367f2bcdbf6ac496f4c7ad5c973c45cdd09ae377ceb4c8a12"),
    ("GPL-1.0", "4a0d740eb4453dafe0e6d04e2d2e4f04c7c85bc1fbef96bc056ea93e7c1c36bc"),
    ("GPL-1.0", "733356cadf8ca8b0ac2db2d593fb7c1a2b0528c7e891f8a911fdaeb64719fff5"),
    ("GPL-1.0", "957cc3a7c373446b3a92dbd2972b96721e714f189d7998ddf1d7081209658305"),
    ("GPL-2.0", "1c8b6127d8afcd1f432ca8c59a08edf9c06e6d01669a30171040f7d7999bee2a"),
    ("GPL-2.0", "4767c85efb312bbe244abef9b752be38b44e810f05ed9bfae182caf068d13fd3"),
    ("GPL-2.0", "8fa94d3d812775805528fff117ea835ed908322b039e129b957550c1e107d3e2"),
    ("GPL-2.0", "a268f9c0a6d81f308a4286dac3b04b899da32e1ba02acf6eb78972ce623846e1"),
    ("GPL-3.0", "04a10e711844fe517f9ffba9481db6a825f2f268002c49184ecb8c942911bff3"),
    ("GPL-3.0", "2461d3d0f596a2725cfabaa41b961da24609b4d95a683a706bb0d3fa879a7efc"),
    ("GPL-3.0", "4868f466a3292b095d887ce2ca00548d3969efb48c33f6aced9a20c59f578c19"),
    ("GPL-3.0", "ce818a0d5cb7a9a9261f63641713dbb4ca4750284738a6c3f546d86d81a541d2"),
    ("LGPL-2.0", "6e6982d8bb4468c5ce7a88e400f1540201513f39e8dd96e3607ee631b813c06f"),
    ("LGPL-2.0", "81ecf332fc652bb79c23397a1431c72d1f39f01ffdcec61843942283b44f4688"),
    ("LGPL-2.0", "aa06ce7f6e464e73e65ec0efa0bc575ef5bb7059ae0137ab610c2e57b32ca95c"),
    ("LGPL-2.1", "127c98b05c4e2851a27843fcf90984e5592c3841d8a6b7638dbcd00bcefe46dd"),
    ("LGPL-2.1", "98d365a8217633113a201b5777e4d26ae0eb1d88079c5e39838162abe1f18db4"),
    ("LGPL-2.1", "e94f6c31379c2076fae91e236d6000ea55d918637fc8f30749aa0fe22a265c7f"),
    ("LGPL-3.0", "13980739d6423be0921994d8ce3ce547437735b0e6733161f70b19c962f194b7"),
    ("MPL-1.1", "979f7243204c7078aaa4d4e66ddf86160e3bfb3a2d6271273e461dc82f604699"),
    ("MPL-2.0", "c0f855aacb6ac1c86bcdd1334db61014d14898798ae14888fea5446cbb9d32e3"),
]
