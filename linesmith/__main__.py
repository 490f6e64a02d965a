from linesmith.cli import main

main()
