"""Models that are fitted to a real table and generate any number of synthetic rows."""

from tabweave.sources.tables import IncompleteModelError
from tabweave.synthesizers.adversarial import AdversarialConfig, AdversarialSynthesizer
from tabweave.synthesizers.base import Synthesizer
from tabweave.synthesizers.copula import CopulaSynthesizer
from tabweave.synthesizers.latent import LatentConfig, LatentSynthesizer

__all__ = [
    "AdversarialConfig",
    "AdversarialSynthesizer",
    "CopulaSynthesizer",
    "IncompleteModelError",
    "LatentConfig",
    "LatentSynthesizer",
    "Synthesizer",
]
